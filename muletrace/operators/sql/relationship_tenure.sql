-- Days from relationship start to account opening per bridge row.
SELECT l.account_id, l.customer_id,
       CAST(COALESCE(date_diff('day', h.relationship_start_date, a.account_opening_date), 0) AS INTEGER) AS active_tenure_days
FROM account_holders l JOIN bank_accounts a ON l.account_id = a.account_id
LEFT JOIN holders h ON l.customer_id = h.customer_id
