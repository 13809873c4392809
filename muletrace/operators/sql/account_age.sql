-- Last transaction date and days from opening to it, per account.
WITH v AS (
    SELECT t.*, TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) AS ts
    FROM bank_txns t
    WHERE t.transaction_id IS NOT NULL AND t.account_id IS NOT NULL
      AND regexp_full_match(t.transaction_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
      AND TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL
),
l AS (SELECT account_id, max(CAST(ts AS DATE)) AS d FROM v GROUP BY account_id)
SELECT a.account_id, a.account_opening_date, l.d AS last_transaction_date,
       CAST(date_diff('day', a.account_opening_date, l.d) AS INTEGER) AS days_since_account_open
FROM bank_accounts a LEFT JOIN l ON a.account_id = l.account_id
