-- Distinct counterparties per active hour and day, maxima and repeat shares.
WITH v AS (
    SELECT t.*, TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) AS ts
    FROM bank_txns t
    WHERE t.transaction_id IS NOT NULL AND t.account_id IS NOT NULL
      AND regexp_full_match(t.transaction_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
      AND TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL
),
h AS (SELECT account_id, count(*) AS n, count(DISTINCT counterparty_id) AS u FROM v GROUP BY account_id, date_trunc('hour', ts)),
d AS (SELECT account_id, count(*) AS n, count(DISTINCT counterparty_id) AS u FROM v GROUP BY account_id, CAST(ts AS DATE)),
hh AS (SELECT account_id, avg(u) AS a, max(u) AS m, avg((n - u) / n) AS r FROM h GROUP BY account_id),
dd AS (SELECT account_id, avg(u) AS a, max(u) AS m, avg((n - u) / n) AS r FROM d GROUP BY account_id)
SELECT account_id, hh.a AS avg_unique_counterparty_1hr, hh.m AS max_unique_counterparty_1hr,
       hh.r AS avg_repeated_counterparty_freq_1hr, dd.a AS avg_unique_counterparty_1day,
       dd.m AS max_unique_counterparty_1day, dd.r AS avg_repeated_counterparty_freq_1day
FROM hh JOIN dd USING (account_id)
