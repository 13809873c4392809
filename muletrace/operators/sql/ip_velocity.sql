-- Mean and maximum distinct IPs per active hour and day.
WITH v AS (
    SELECT t.*, TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) AS ts
    FROM bank_txns t
    WHERE t.transaction_id IS NOT NULL AND t.account_id IS NOT NULL
      AND regexp_full_match(t.transaction_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
      AND TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL
), ve AS (
    SELECT v.*, d.latitude, d.longitude, d.ip_address, d.balance_after_transaction,
           d.part_transaction_type, d.atm_deposit_channel_code, d.transaction_sub_type
    FROM v LEFT JOIN txn_details d ON v.transaction_id = d.transaction_id
),
h AS (SELECT account_id, count(DISTINCT ip_address) AS u FROM ve WHERE ip_address IS NOT NULL GROUP BY account_id, date_trunc('hour', ts)),
d AS (SELECT account_id, count(DISTINCT ip_address) AS u FROM ve WHERE ip_address IS NOT NULL GROUP BY account_id, CAST(ts AS DATE))
SELECT account_id, CAST(round(avg(h.u)) AS BIGINT) AS avg_unique_ip_hour, dd.a AS avg_unique_ip_day,
       max(h.u) AS max_unique_ip_hour, dd.m AS max_unique_ip_day
FROM h JOIN (SELECT account_id, CAST(round(avg(u)) AS BIGINT) AS a, max(u) AS m FROM d GROUP BY account_id) dd USING (account_id)
GROUP BY account_id, dd.a, dd.m
