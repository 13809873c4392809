-- Distinct counterparties overall, on credits and debits, and the repeat share.
WITH v AS (
    SELECT t.*, TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) AS ts
    FROM bank_txns t
    WHERE t.transaction_id IS NOT NULL AND t.account_id IS NOT NULL
      AND regexp_full_match(t.transaction_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
      AND TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL
)
SELECT account_id, count(DISTINCT counterparty_id) AS unique_counterparty_count,
       (count(*) - count(DISTINCT counterparty_id)) / count(*) AS repeated_counterparty_frequency,
       count(DISTINCT CASE WHEN txn_type = 'C' THEN counterparty_id END) AS unique_credit_counterparty_count,
       count(DISTINCT CASE WHEN txn_type = 'D' THEN counterparty_id END) AS unique_debit_counterparty_count
FROM v GROUP BY account_id
