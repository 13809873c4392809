-- Mean and exact median gap in seconds between consecutive transactions.
WITH v AS (
    SELECT t.*, TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) AS ts
    FROM bank_txns t
    WHERE t.transaction_id IS NOT NULL AND t.account_id IS NOT NULL
      AND regexp_full_match(t.transaction_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
      AND TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL
),
g AS (SELECT account_id,
             epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY account_id ORDER BY ts, transaction_id)) AS us
      FROM v),
a AS (SELECT DISTINCT account_id FROM v)
SELECT a.account_id, avg(us) / 1e6 AS avg_time_between_txn_sec, median(us / 1e6) AS median_time_between_txn_sec
FROM a LEFT JOIN g ON a.account_id = g.account_id AND g.us IS NOT NULL
GROUP BY a.account_id
