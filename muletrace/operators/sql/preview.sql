-- The first five ledger rows by transaction id.
SELECT * FROM bank_txns ORDER BY transaction_id LIMIT 5
