-- Shared-account and multi-row customer flags per bridge row.
SELECT l.customer_id, l.account_id,
       CAST(count(DISTINCT l.customer_id) OVER (PARTITION BY l.account_id) > 1 AS INTEGER) AS multi_customer,
       CAST(count(*) OVER (PARTITION BY l.customer_id) > 1 AS INTEGER) AS duplicate_customer_flag
FROM account_holders l
