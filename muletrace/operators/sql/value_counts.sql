-- Rows per raw channel and transaction type pair, with its share.
SELECT channel, txn_type, count(*) AS n, count(*) / (SELECT count(*) FROM bank_txns) AS share
FROM bank_txns GROUP BY channel, txn_type
