-- Credit and debit totals, maxima, amount ratio and row shares.
WITH v AS (
    SELECT t.*, TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) AS ts
    FROM bank_txns t
    WHERE t.transaction_id IS NOT NULL AND t.account_id IS NOT NULL
      AND regexp_full_match(t.transaction_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
      AND TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL
),
g AS (SELECT account_id,
             COALESCE(sum(amount) FILTER (WHERE txn_type = 'C'), 0.0) AS tc,
             COALESCE(sum(amount) FILTER (WHERE txn_type = 'D'), 0.0) AS td,
             max(amount) FILTER (WHERE txn_type = 'C') AS mc,
             max(amount) FILTER (WHERE txn_type = 'D') AS md,
             count(*) FILTER (WHERE txn_type = 'C') AS nc,
             count(*) FILTER (WHERE txn_type = 'D') AS nd,
             count(*) AS n
      FROM v GROUP BY account_id)
SELECT account_id, tc AS total_credit_amount, td AS total_debit_amount, mc AS max_credit_amount,
       md AS max_debit_amount, CASE WHEN td <> 0 THEN tc / td END AS credit_debit_ratio,
       nc / n AS credit_ratio, nd / n AS debit_ratio
FROM g
