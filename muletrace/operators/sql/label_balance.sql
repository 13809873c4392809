-- Labelled accounts, mules and mule rate overall and per product family.
WITH j AS (SELECT COALESCE(a.product_family, 'UNKNOWN') AS f, l.is_mule FROM mule_labels l
           LEFT JOIN bank_accounts a ON l.account_id = a.account_id)
SELECT 'ALL' AS product_family, count(*) AS rows, count(*) FILTER (WHERE is_mule = 1) AS mules,
       count(*) FILTER (WHERE is_mule = 1) / count(*) AS mule_rate FROM j
UNION ALL
SELECT f, count(*), count(*) FILTER (WHERE is_mule = 1), count(*) FILTER (WHERE is_mule = 1) / count(*) FROM j GROUP BY f
