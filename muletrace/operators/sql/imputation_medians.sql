-- Medians of numeric account columns over labelled accounts.
WITH t AS (SELECT * FROM bank_accounts WHERE account_id IN (SELECT account_id FROM mule_labels))
SELECT 'avg_balance' AS column_name, median(avg_balance) AS median_value, count(avg_balance) AS non_null FROM t
UNION ALL SELECT 'monthly_avg_balance', median(monthly_avg_balance), count(monthly_avg_balance) FROM t
UNION ALL SELECT 'quarterly_avg_balance', median(quarterly_avg_balance), count(quarterly_avg_balance) FROM t
UNION ALL SELECT 'daily_avg_balance', median(daily_avg_balance), count(daily_avg_balance) FROM t
UNION ALL SELECT 'num_chequebooks', CAST(median(num_chequebooks) AS DOUBLE), count(num_chequebooks) FROM t
