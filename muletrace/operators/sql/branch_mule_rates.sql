-- Mule counts and rates by branch state and type.
WITH j AS (SELECT COALESCE(b.branch_state, 'UNKNOWN') AS s, COALESCE(lower(trim(b.branch_type)), 'UNKNOWN') AS t, l.is_mule
           FROM mule_labels l LEFT JOIN bank_accounts a ON l.account_id = a.account_id
           LEFT JOIN branches b ON a.branch_code = b.branch_code)
SELECT s AS branch_state, t AS branch_type, count(*) AS accounts, count(*) FILTER (WHERE is_mule = 1) AS mules,
       count(*) FILTER (WHERE is_mule = 1) / count(*) AS mule_rate
FROM j GROUP BY s, t
