-- Shares of rows in hours 0-6 and 7-22.
WITH v AS (
    SELECT t.*, TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) AS ts
    FROM bank_txns t
    WHERE t.transaction_id IS NOT NULL AND t.account_id IS NOT NULL
      AND regexp_full_match(t.transaction_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
      AND TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL
)
SELECT account_id, count(*) FILTER (WHERE hour(ts) BETWEEN 0 AND 6) / count(*) AS night_txn_rate,
       count(*) FILTER (WHERE hour(ts) BETWEEN 7 AND 22) / count(*) AS day_txn_rate
FROM v GROUP BY account_id
