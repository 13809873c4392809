-- Largest row count in fixed ten-minute, hour, day and Monday-based week buckets.
WITH v AS (
    SELECT t.*, TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) AS ts
    FROM bank_txns t
    WHERE t.transaction_id IS NOT NULL AND t.account_id IS NOT NULL
      AND regexp_full_match(t.transaction_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
      AND TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL
),
t AS (SELECT account_id, floor(epoch(ts) / 600) AS b FROM v),
p10 AS (SELECT account_id, max(n) AS x FROM (SELECT account_id, b, count(*) n FROM t GROUP BY ALL) GROUP BY account_id),
ph AS (SELECT account_id, max(n) AS x FROM (SELECT account_id, date_trunc('hour', ts), count(*) n FROM v GROUP BY ALL) GROUP BY account_id),
pd AS (SELECT account_id, max(n) AS x FROM (SELECT account_id, CAST(ts AS DATE), count(*) n FROM v GROUP BY ALL) GROUP BY account_id),
pw AS (SELECT account_id, max(n) AS x FROM (SELECT account_id, date_trunc('week', ts), count(*) n FROM v GROUP BY ALL) GROUP BY account_id)
SELECT account_id, p10.x AS max_txn_10min, ph.x AS max_txn_1hr, pd.x AS max_txn_1day, pw.x AS max_txn_1week
FROM p10 JOIN ph USING (account_id) JOIN pd USING (account_id) JOIN pw USING (account_id)
