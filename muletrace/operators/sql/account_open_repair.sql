-- Negative ages to unknown, flagged, filled with the overall median.
WITH v AS (
    SELECT t.*, TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) AS ts
    FROM bank_txns t
    WHERE t.transaction_id IS NOT NULL AND t.account_id IS NOT NULL
      AND regexp_full_match(t.transaction_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
      AND TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL
),
l AS (SELECT account_id, max(CAST(ts AS DATE)) AS d FROM v GROUP BY account_id),
g AS (SELECT a.account_id, date_diff('day', a.account_opening_date, l.d) AS age
      FROM bank_accounts a LEFT JOIN l ON a.account_id = l.account_id),
f AS (SELECT account_id, CASE WHEN age >= 0 THEN CAST(age AS DOUBLE) END AS age FROM g)
SELECT account_id, COALESCE(age, (SELECT median(age) FROM f)) AS account_age_days,
       CAST(age IS NULL AS INTEGER) AS account_open_issue_flag
FROM f
