-- Mean distinct categories and channels per active hour and day.
WITH v AS (
    SELECT t.*, TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) AS ts
    FROM bank_txns t
    WHERE t.transaction_id IS NOT NULL AND t.account_id IS NOT NULL
      AND regexp_full_match(t.transaction_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
      AND TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL
),
h AS (SELECT account_id, date_trunc('hour', ts) AS b, count(DISTINCT mcc_code) AS m, count(DISTINCT channel) AS c
      FROM v GROUP BY account_id, date_trunc('hour', ts)),
d AS (SELECT account_id, CAST(ts AS DATE) AS b, count(DISTINCT mcc_code) AS m, count(DISTINCT channel) AS c
      FROM v GROUP BY account_id, CAST(ts AS DATE)),
hh AS (SELECT account_id, CAST(trunc(avg(m)) AS BIGINT) AS mh, CAST(round(avg(c)) AS BIGINT) AS ch FROM h GROUP BY account_id),
dd AS (SELECT account_id, CAST(trunc(avg(m)) AS BIGINT) AS md, CAST(round(avg(c)) AS BIGINT) AS cd FROM d GROUP BY account_id)
SELECT account_id, mh AS avg_unique_mcc_per_hour, md AS avg_unique_mcc_per_day,
       ch AS avg_unique_channel_per_hour, cd AS avg_unique_channel_per_day
FROM hh JOIN dd USING (account_id)
