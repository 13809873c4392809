-- Same-day, same-amount groups with both a credit and a debit.
WITH v AS (
    SELECT t.*, TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) AS ts
    FROM bank_txns t
    WHERE t.transaction_id IS NOT NULL AND t.account_id IS NOT NULL
      AND regexp_full_match(t.transaction_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
      AND TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL
),
g AS (SELECT account_id, CAST(ts AS DATE) AS d, amount,
             bool_or(txn_type = 'C') AS c, bool_or(txn_type = 'D') AS dd
      FROM v GROUP BY account_id, CAST(ts AS DATE), amount)
SELECT account_id, count(*) AS rapid_passthrough_count FROM g WHERE c AND dd GROUP BY account_id
