-- Accounts with branch attributes and scheme code.
SELECT a.*, b.branch_address, b.branch_pin_code, b.branch_city, b.branch_state, b.branch_type,
       b.branch_employee_count, b.branch_turnover, b.branch_asset_size, s.scheme_code
FROM bank_accounts a LEFT JOIN branches b ON a.branch_code = b.branch_code
LEFT JOIN account_schemes s ON a.account_id = s.account_id
