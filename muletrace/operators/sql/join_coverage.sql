-- Partner coverage of each left join in the job chain.
SELECT 'txns_details' AS join_name, (SELECT count(*) FROM bank_txns) AS left_rows,
       (SELECT count(*) FROM bank_txns l WHERE EXISTS (SELECT 1 FROM txn_details r WHERE r.transaction_id = l.transaction_id)) AS matched,
       (SELECT count(*) FROM bank_txns l WHERE NOT EXISTS (SELECT 1 FROM txn_details r WHERE r.transaction_id = l.transaction_id)) AS unmatched,
       (SELECT count(*) FROM bank_txns l LEFT JOIN txn_details r ON r.transaction_id = l.transaction_id) AS output_rows
UNION ALL
SELECT 'accounts_branches' AS join_name, (SELECT count(*) FROM bank_accounts) AS left_rows,
       (SELECT count(*) FROM bank_accounts l WHERE EXISTS (SELECT 1 FROM branches r WHERE r.branch_code = l.branch_code)) AS matched,
       (SELECT count(*) FROM bank_accounts l WHERE NOT EXISTS (SELECT 1 FROM branches r WHERE r.branch_code = l.branch_code)) AS unmatched,
       (SELECT count(*) FROM bank_accounts l LEFT JOIN branches r ON r.branch_code = l.branch_code) AS output_rows
UNION ALL
SELECT 'accounts_schemes' AS join_name, (SELECT count(*) FROM bank_accounts) AS left_rows,
       (SELECT count(*) FROM bank_accounts l WHERE EXISTS (SELECT 1 FROM account_schemes r WHERE r.account_id = l.account_id)) AS matched,
       (SELECT count(*) FROM bank_accounts l WHERE NOT EXISTS (SELECT 1 FROM account_schemes r WHERE r.account_id = l.account_id)) AS unmatched,
       (SELECT count(*) FROM bank_accounts l LEFT JOIN account_schemes r ON r.account_id = l.account_id) AS output_rows
UNION ALL
SELECT 'accounts_holders' AS join_name, (SELECT count(*) FROM bank_accounts) AS left_rows,
       (SELECT count(*) FROM bank_accounts l WHERE EXISTS (SELECT 1 FROM account_holders r WHERE r.account_id = l.account_id)) AS matched,
       (SELECT count(*) FROM bank_accounts l WHERE NOT EXISTS (SELECT 1 FROM account_holders r WHERE r.account_id = l.account_id)) AS unmatched,
       (SELECT count(*) FROM bank_accounts l LEFT JOIN account_holders r ON r.account_id = l.account_id) AS output_rows
UNION ALL
SELECT 'holders_profiles' AS join_name, (SELECT count(*) FROM holders) AS left_rows,
       (SELECT count(*) FROM holders l WHERE EXISTS (SELECT 1 FROM holder_profiles r WHERE r.customer_id = l.customer_id)) AS matched,
       (SELECT count(*) FROM holders l WHERE NOT EXISTS (SELECT 1 FROM holder_profiles r WHERE r.customer_id = l.customer_id)) AS unmatched,
       (SELECT count(*) FROM holders l LEFT JOIN holder_profiles r ON r.customer_id = l.customer_id) AS output_rows
UNION ALL
SELECT 'holders_products' AS join_name, (SELECT count(*) FROM holders) AS left_rows,
       (SELECT count(*) FROM holders l WHERE EXISTS (SELECT 1 FROM holder_products r WHERE r.customer_id = l.customer_id)) AS matched,
       (SELECT count(*) FROM holders l WHERE NOT EXISTS (SELECT 1 FROM holder_products r WHERE r.customer_id = l.customer_id)) AS unmatched,
       (SELECT count(*) FROM holders l LEFT JOIN holder_products r ON r.customer_id = l.customer_id) AS output_rows
UNION ALL
SELECT 'txns_accounts' AS join_name, (SELECT count(*) FROM bank_txns) AS left_rows,
       (SELECT count(*) FROM bank_txns l WHERE EXISTS (SELECT 1 FROM bank_accounts r WHERE r.account_id = l.account_id)) AS matched,
       (SELECT count(*) FROM bank_txns l WHERE NOT EXISTS (SELECT 1 FROM bank_accounts r WHERE r.account_id = l.account_id)) AS unmatched,
       (SELECT count(*) FROM bank_txns l LEFT JOIN bank_accounts r ON r.account_id = l.account_id) AS output_rows
