-- Zero for young accounts, then the product-family median.
WITH v AS (
    SELECT t.*, TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) AS ts
    FROM bank_txns t
    WHERE t.transaction_id IS NOT NULL AND t.account_id IS NOT NULL
      AND regexp_full_match(t.transaction_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
      AND TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL
),
l AS (SELECT account_id, max(CAST(ts AS DATE)) AS d FROM v GROUP BY account_id),
g AS (SELECT a.account_id, a.product_family, a.avg_balance AS ab, a.monthly_avg_balance AS mb,
             COALESCE(date_diff('day', a.account_opening_date, l.d) < 30, false) AS young
      FROM bank_accounts a LEFT JOIN l ON a.account_id = l.account_id),
s AS (SELECT account_id, product_family, ab IS NULL AS abm, mb IS NULL AS mbm,
             CASE WHEN ab IS NULL AND young THEN 0.0 ELSE ab END AS ab,
             CASE WHEN mb IS NULL AND young THEN 0.0 ELSE mb END AS mb FROM g),
m AS (SELECT product_family, median(ab) AS mab, median(mb) AS mmb FROM s GROUP BY product_family)
SELECT s.account_id, s.product_family, COALESCE(s.ab, m.mab) AS avg_balance, COALESCE(s.mb, m.mmb) AS monthly_avg_balance,
       CAST(abm AS INTEGER) AS avg_balance_missing, CAST(mbm AS INTEGER) AS monthly_avg_balance_missing
FROM s LEFT JOIN m ON s.product_family IS NOT DISTINCT FROM m.product_family
