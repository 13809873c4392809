-- Deposit-machine use flags from the list of ATM deposit codes.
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
),
s AS (SELECT account_id, string_agg(DISTINCT atm_deposit_channel_code, ',' ORDER BY atm_deposit_channel_code) AS t
      FROM ve GROUP BY account_id),
w AS (SELECT account_id, CASE COALESCE(t, 'NO_ATM') WHEN 'CRM,CDM' THEN 'CDM,CRM' WHEN 'REC' THEN 'CRM'
                              ELSE COALESCE(t, 'NO_ATM') END AS t FROM s)
SELECT account_id, t AS atm_deposit_types, CAST(contains(t, 'CDM') AS INTEGER) AS uses_cdm,
       CAST(contains(t, 'CRM') AS INTEGER) AS uses_crm,
       CAST(contains(t, 'CDM') AND contains(t, 'CRM') AS INTEGER) AS uses_both_atm,
       CAST(t = 'NO_ATM' AS INTEGER) AS no_atm_deposit
FROM w
