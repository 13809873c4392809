-- Transactions per hour, day, week and month of the active span.
WITH v AS (
    SELECT t.*, TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) AS ts
    FROM bank_txns t
    WHERE t.transaction_id IS NOT NULL AND t.account_id IS NOT NULL
      AND regexp_full_match(t.transaction_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
      AND TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL
),
g AS (SELECT account_id, count(*) AS n, min(ts) AS f, max(ts) AS l FROM v GROUP BY account_id)
SELECT account_id,
       n / (date_diff('hour', date_trunc('hour', f), date_trunc('hour', l)) + 1) AS avg_txn_per_hr,
       n / (date_diff('day', CAST(f AS DATE), CAST(l AS DATE)) + 1) AS avg_txn_per_day,
       n / (floor(date_diff('day', CAST(f AS DATE), CAST(l AS DATE)) / 7) + 1) AS avg_txn_per_week,
       n / ((year(l) - year(f)) * 12 + (month(l) - month(f)) + 1) AS avg_txn_per_month
FROM g
