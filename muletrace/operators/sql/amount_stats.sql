-- Sum, mean, extremes, population deviation and exact median of signed amounts.
WITH v AS (
    SELECT t.*, TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) AS ts
    FROM bank_txns t
    WHERE t.transaction_id IS NOT NULL AND t.account_id IS NOT NULL
      AND regexp_full_match(t.transaction_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
      AND TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL
)
SELECT account_id, sum(amount) AS total_transaction_amount, avg(amount) AS avg_transaction_amount,
       max(amount) AS max_transaction_amount, min(amount) AS min_transaction_amount,
       stddev_pop(amount) AS std_transaction_amount, median(amount) AS median_transaction_amount
FROM v GROUP BY account_id
