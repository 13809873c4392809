-- Account dates as days before 2025-01-01.
SELECT account_id,
       CAST(date_diff('day', account_opening_date, DATE '2025-01-01') AS INTEGER) AS account_opening_date_days,
       CAST(date_diff('day', last_mobile_update_date, DATE '2025-01-01') AS INTEGER) AS last_mobile_update_date_days,
       CAST(date_diff('day', last_kyc_date, DATE '2025-01-01') AS INTEGER) AS last_kyc_date_days,
       CAST(date_diff('day', freeze_date, DATE '2025-01-01') AS INTEGER) AS freeze_date_days,
       CAST(date_diff('day', unfreeze_date, DATE '2025-01-01') AS INTEGER) AS unfreeze_date_days
FROM bank_accounts
