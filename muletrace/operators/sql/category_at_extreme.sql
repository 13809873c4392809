-- Category and channel of the largest and smallest amount per account.
WITH v AS (
    SELECT t.*, TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) AS ts
    FROM bank_txns t
    WHERE t.transaction_id IS NOT NULL AND t.account_id IS NOT NULL
      AND regexp_full_match(t.transaction_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
      AND TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL
),
a AS (SELECT DISTINCT account_id FROM v),
mx AS (SELECT account_id, mcc_code,
              row_number() OVER (PARTITION BY account_id ORDER BY amount DESC, mcc_code DESC) AS r1,
              row_number() OVER (PARTITION BY account_id ORDER BY amount, mcc_code) AS r2
       FROM v WHERE amount IS NOT NULL AND mcc_code IS NOT NULL),
cx AS (SELECT account_id, channel,
              row_number() OVER (PARTITION BY account_id ORDER BY amount DESC, channel DESC) AS r1,
              row_number() OVER (PARTITION BY account_id ORDER BY amount, channel) AS r2
       FROM v WHERE amount IS NOT NULL AND channel IS NOT NULL)
SELECT a.account_id,
       (SELECT mcc_code FROM mx WHERE mx.account_id = a.account_id AND r1 = 1) AS mcc_max_amount,
       (SELECT mcc_code FROM mx WHERE mx.account_id = a.account_id AND r2 = 1) AS mcc_min_amount,
       (SELECT channel FROM cx WHERE cx.account_id = a.account_id AND r1 = 1) AS channel_max_amount,
       (SELECT channel FROM cx WHERE cx.account_id = a.account_id AND r2 = 1) AS channel_min_amount
FROM a
