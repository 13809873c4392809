-- Labelled accounts on the scoring list or missing from the account table.
SELECT DISTINCT account_id, 'train_test_overlap' AS issue, CAST(is_mule AS INTEGER) AS is_mule FROM mule_labels
WHERE account_id IN (SELECT account_id FROM scoring_accounts)
UNION ALL
SELECT DISTINCT account_id, 'label_without_account', CAST(is_mule AS INTEGER) FROM mule_labels
WHERE account_id NOT IN (SELECT account_id FROM bank_accounts)
