-- Least frequent channel and category per account; the null group wins ties.
WITH v AS (
    SELECT t.*, TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) AS ts
    FROM bank_txns t
    WHERE t.transaction_id IS NOT NULL AND t.account_id IS NOT NULL
      AND regexp_full_match(t.transaction_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
      AND TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL
),
m AS (SELECT account_id, mcc_code, count(*) AS n FROM v GROUP BY account_id, mcc_code),
c AS (SELECT account_id, channel, count(*) AS n FROM v GROUP BY account_id, channel),
mb AS (SELECT account_id, mcc_code, row_number() OVER (PARTITION BY account_id ORDER BY n, mcc_code IS NOT NULL, mcc_code) AS rn FROM m),
cb AS (SELECT account_id, channel, row_number() OVER (PARTITION BY account_id ORDER BY n, channel IS NOT NULL, channel) AS rn FROM c)
SELECT cb.account_id, cb.channel AS least_common_channel, mb.mcc_code AS least_common_mcc_code
FROM (SELECT * FROM cb WHERE rn = 1) cb JOIN (SELECT * FROM mb WHERE rn = 1) mb USING (account_id)
