-- Valid ledger rows, distinct categories and channels per account.
WITH v AS (
    SELECT t.*, TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) AS ts
    FROM bank_txns t
    WHERE t.transaction_id IS NOT NULL AND t.account_id IS NOT NULL
      AND regexp_full_match(t.transaction_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
      AND TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL
)
SELECT account_id, count(*) AS total_transactions, count(DISTINCT mcc_code) AS unique_mcc_count,
       count(DISTINCT channel) AS unique_channel_count
FROM v GROUP BY account_id
