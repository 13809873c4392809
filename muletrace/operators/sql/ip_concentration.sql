-- IP-tagged rows, share, distinct IPs and the top IP's dominance.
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
r AS (SELECT account_id, count(*) AS n FROM ve GROUP BY account_id),
k AS (SELECT account_id, ip_address, count(*) AS k FROM ve WHERE ip_address IS NOT NULL GROUP BY ALL),
i AS (SELECT account_id, sum(k) AS t, count(*) AS u, max(k) AS top FROM k GROUP BY account_id)
SELECT account_id, CAST(COALESCE(t, 0) AS BIGINT) AS ip_txn_count, COALESCE(t, 0) / n AS ip_frac,
       COALESCE(u, 0) AS unique_ip_count, top AS top_ip_count, top / t AS top_ip_share
FROM r LEFT JOIN i USING (account_id)
