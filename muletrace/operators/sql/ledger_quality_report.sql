-- One-row audit of the ledger: drops by reason, repeats and extension coverage.
SELECT count(*) AS ledger_rows, count(DISTINCT transaction_id) AS distinct_txn_ids,
       count(*) - count(DISTINCT transaction_id) AS duplicate_rows,
       count(*) FILTER (WHERE account_id IS NULL) AS missing_account,
       count(*) FILTER (WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND NOT COALESCE(regexp_full_match(transaction_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') AND TRY_CAST(replace(transaction_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)) AS bad_timestamp,
       count(*) FILTER (WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND COALESCE(regexp_full_match(transaction_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') AND TRY_CAST(replace(transaction_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)) AS clean_rows,
       (SELECT count(*) FROM txn_details) AS detail_rows,
       count(*) FILTER (WHERE transaction_id IN (SELECT transaction_id FROM txn_details)) AS matched_rows,
       count(*) - count(*) FILTER (WHERE transaction_id IN (SELECT transaction_id FROM txn_details)) AS unmatched_rows,
       (SELECT count(*) FROM txn_details d WHERE d.transaction_id NOT IN (SELECT transaction_id FROM bank_txns WHERE transaction_id IS NOT NULL)) AS orphan_details,
       count(DISTINCT account_id) AS accounts
FROM bank_txns
