-- Rows, distinct keys and surplus rows of each table key.
SELECT 'bank_txns.transaction_id' AS key_name, count(*) AS total_rows, count(DISTINCT transaction_id) AS unique_keys,
       count(*) - count(DISTINCT transaction_id) AS duplicates FROM bank_txns
UNION ALL SELECT 'txn_details.transaction_id', count(*), count(DISTINCT transaction_id), count(*) - count(DISTINCT transaction_id) FROM txn_details
UNION ALL SELECT 'bank_accounts.account_id', count(*), count(DISTINCT account_id), count(*) - count(DISTINCT account_id) FROM bank_accounts
UNION ALL SELECT 'account_holders.customer_id+account_id', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT customer_id, account_id FROM account_holders WHERE customer_id IS NOT NULL AND account_id IS NOT NULL)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id, account_id FROM account_holders WHERE customer_id IS NOT NULL AND account_id IS NOT NULL))
       FROM account_holders
UNION ALL SELECT 'account_holders.account_id', count(*), count(DISTINCT account_id), count(*) - count(DISTINCT account_id) FROM account_holders
UNION ALL SELECT 'holders.customer_id', count(*), count(DISTINCT customer_id), count(*) - count(DISTINCT customer_id) FROM holders
UNION ALL SELECT 'mule_labels.account_id', count(*), count(DISTINCT account_id), count(*) - count(DISTINCT account_id) FROM mule_labels
UNION ALL SELECT 'scoring_accounts.account_id', count(*), count(DISTINCT account_id), count(*) - count(DISTINCT account_id) FROM scoring_accounts
UNION ALL SELECT 'mule_scores.account_id', count(*), count(DISTINCT account_id), count(*) - count(DISTINCT account_id) FROM mule_scores
