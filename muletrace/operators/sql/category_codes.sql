-- Ordinal codes learned on labelled accounts, -1 for unseen values.
WITH f AS (SELECT account_id, COALESCE(product_family, 'Unknown') AS pf, COALESCE(account_status, 'Unknown') AS st,
                  COALESCE(product_code, 'Unknown') AS pc, COALESCE(currency_code, 'Unknown') AS cc FROM bank_accounts),
t AS (SELECT * FROM f WHERE account_id IN (SELECT account_id FROM mule_labels)),
v1 AS (SELECT pf, CAST(row_number() OVER (ORDER BY pf) - 1 AS INTEGER) AS c FROM (SELECT DISTINCT pf FROM t)),
v2 AS (SELECT st, CAST(row_number() OVER (ORDER BY st) - 1 AS INTEGER) AS c FROM (SELECT DISTINCT st FROM t)),
v3 AS (SELECT pc, CAST(row_number() OVER (ORDER BY pc) - 1 AS INTEGER) AS c FROM (SELECT DISTINCT pc FROM t)),
v4 AS (SELECT cc, CAST(row_number() OVER (ORDER BY cc) - 1 AS INTEGER) AS c FROM (SELECT DISTINCT cc FROM t))
SELECT f.account_id, COALESCE(v1.c, -1) AS product_family_code, COALESCE(v2.c, -1) AS account_status_code,
       COALESCE(v3.c, -1) AS product_code_code, COALESCE(v4.c, -1) AS currency_code_code
FROM f LEFT JOIN v1 USING (pf) LEFT JOIN v2 USING (st) LEFT JOIN v3 USING (pc) LEFT JOIN v4 USING (cc)
