-- Rows per delivery batch of the ledger and its extension.
SELECT 'bank_txns' AS table_name, batch_no, count(*) AS row_count, 9 AS column_count FROM bank_txns GROUP BY batch_no
UNION ALL
SELECT 'txn_details', batch_no, count(*), 9 FROM txn_details GROUP BY batch_no
