-- Extension rows whose transaction is not in the ledger.
SELECT * FROM txn_details d WHERE NOT EXISTS (SELECT 1 FROM bank_txns t WHERE t.transaction_id = d.transaction_id)
