-- Most frequent category and channel per account; ties to the smallest value.
WITH v AS (
    SELECT t.*, TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) AS ts
    FROM bank_txns t
    WHERE t.transaction_id IS NOT NULL AND t.account_id IS NOT NULL
      AND regexp_full_match(t.transaction_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
      AND TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL
),
m AS (SELECT account_id, mcc_code, count(*) AS n FROM v GROUP BY account_id, mcc_code),
c AS (SELECT account_id, channel, count(*) AS n FROM v GROUP BY account_id, channel),
mb AS (SELECT account_id, mcc_code, row_number() OVER (PARTITION BY account_id ORDER BY n DESC, mcc_code) AS rn
       FROM m WHERE mcc_code IS NOT NULL),
cb AS (SELECT account_id, channel, row_number() OVER (PARTITION BY account_id ORDER BY n DESC, channel) AS rn
       FROM c WHERE channel IS NOT NULL),
mf AS (SELECT account_id, max(n) AS f FROM m GROUP BY account_id),
cf AS (SELECT account_id, max(n) AS f FROM c GROUP BY account_id)
SELECT mf.account_id, mb.mcc_code AS most_common_mcc, mf.f AS max_mcc_frequency,
       cb.channel AS most_common_channel, cf.f AS max_channel_frequency
FROM mf JOIN cf USING (account_id)
LEFT JOIN (SELECT * FROM mb WHERE rn = 1) mb USING (account_id)
LEFT JOIN (SELECT * FROM cb WHERE rn = 1) cb USING (account_id)
