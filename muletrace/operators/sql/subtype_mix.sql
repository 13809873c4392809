-- Shares of sub types and part transaction types among all rows.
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
SELECT account_id,
       count(*) FILTER (WHERE transaction_sub_type = 'CLT_CASH') / count(*) AS clt_cash_ratio,
       count(*) FILTER (WHERE transaction_sub_type = 'LOAN') / count(*) AS loan_ratio,
       count(*) FILTER (WHERE transaction_sub_type = 'NORMAL') / count(*) AS normal_ratio,
       count(*) FILTER (WHERE part_transaction_type = 'CI') / count(*) AS ci_ratio,
       count(*) FILTER (WHERE part_transaction_type = 'BI') / count(*) AS bi_ratio,
       count(*) FILTER (WHERE part_transaction_type = 'IP') / count(*) AS ip_ratio,
       count(*) FILTER (WHERE part_transaction_type = 'IC') / count(*) AS ic_ratio
FROM ve GROUP BY account_id
