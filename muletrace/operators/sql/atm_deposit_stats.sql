-- ATM cash deposits, their share and the sorted list of deposit codes.
WITH v AS (
    SELECT t.*, TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) AS ts
    FROM bank_txns t
    WHERE t.transaction_id IS NOT NULL AND t.account_id IS NOT NULL
      AND regexp_full_match(t.transaction_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
      AND TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL
), ve AS (
    SELECT v.*, d.latitude, d.longitude, d.ip_address, d.balance_after_transaction,
           d.part_transaction_type, d.atm_deposit_channel_code, d.transaction_sub_type
    FROM v LEFT JOIN txn_details d ON v.transaction_id = d.transaction_id
)
SELECT account_id, count(*) FILTER (WHERE atm_deposit_channel_code IN ('CDM', 'CRM')) AS atm_deposit_count,
       count(*) FILTER (WHERE atm_deposit_channel_code IN ('CDM', 'CRM')) / count(*) AS atm_deposit_frac,
       string_agg(DISTINCT atm_deposit_channel_code, ',' ORDER BY atm_deposit_channel_code) AS atm_deposit_types
FROM ve GROUP BY account_id
