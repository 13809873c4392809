-- Monthly timeline written directly in DuckDB SQL over the raw tables
-- bank_txns and txn_details; used as an independent check of the Spark job.
WITH parsed AS (
    SELECT t.*,
           CASE WHEN regexp_full_match(t.transaction_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
                THEN TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) END AS ts
    FROM bank_txns t
), clean AS (
    SELECT p.transaction_id, p.account_id, p.ts,
           strftime(p.ts, '%Y-%m') AS year_month,
           CAST(p.ts AS DATE) AS txn_date,
           COALESCE(p.amount, 0.0) AS amount,
           upper(trim(p.txn_type)) AS txn_type,
           upper(trim(p.channel)) AS channel,
           p.counterparty_id,
           d.ip_address,
           d.balance_after_transaction AS balance_after,
           upper(trim(d.part_transaction_type)) AS part_txn_type,
           COALESCE(upper(trim(d.atm_deposit_channel_code)), '') AS atm_ch,
           upper(trim(d.transaction_sub_type)) AS sub_type,
           d.latitude, d.longitude
    FROM parsed p LEFT JOIN txn_details d ON p.transaction_id = d.transaction_id
    WHERE p.transaction_id IS NOT NULL AND p.account_id IS NOT NULL AND p.ts IS NOT NULL
), flagged AS (
    SELECT *,
           CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
                THEN CAST(CAST(floor(latitude) AS BIGINT) AS VARCHAR) || '_' || CAST(CAST(floor(longitude) AS BIGINT) AS VARCHAR)
           END AS geo_cell,
           COALESCE(txn_type = 'C', false) AS is_credit,
           COALESCE(txn_type = 'D', false) AS is_debit,
           (hour(ts) >= 22 OR hour(ts) < 6) AS is_night,
           COALESCE(channel IN ('UPI', 'UPC', 'UPD'), false) AS is_upi,
           COALESCE(channel IN ('ATM', 'CDM', 'CRM', 'CASH'), false) AS is_cash,
           atm_ch IN ('CDM', 'CRM') AS is_atm_deposit,
           COALESCE(sub_type = 'CLT_CASH', false) AS is_clt_cash,
           COALESCE(part_txn_type = 'CI', false) AS is_ci,
           (amount % 100 = 0) AS is_round,
           (COALESCE(txn_type = 'C', false) AND amount BETWEEN 180000 AND 200000) AS is_structuring
    FROM clean
), ordered AS (
    SELECT *,
           CASE WHEN is_credit THEN amount ELSE -amount END AS signed_amount,
           lag(balance_after) OVER (PARTITION BY account_id ORDER BY ts, transaction_id) AS prev_balance,
           lag(ip_address) OVER (PARTITION BY account_id ORDER BY ts, transaction_id) AS prev_ip
    FROM flagged
), daily AS (
    SELECT account_id, year_month, txn_date, count(*) AS n, sum(abs(amount)) AS amt
    FROM flagged GROUP BY account_id, year_month, txn_date
), daily_peaks AS (
    SELECT account_id, year_month, max(n) AS monthly_max_daily_txn_count, max(amt) AS monthly_max_daily_amount
    FROM daily GROUP BY account_id, year_month
), agg AS (
    SELECT account_id, year_month,
           count(*) AS monthly_txn_count,
           sum(abs(amount)) AS monthly_total_amount,
           avg(abs(amount)) AS monthly_avg_amount,
           max(abs(amount)) AS monthly_max_amount,
           COALESCE(sum(CASE WHEN is_credit THEN abs(amount) END), 0.0) AS monthly_credit,
           COALESCE(sum(CASE WHEN is_debit THEN abs(amount) END), 0.0) AS monthly_debit,
           count(*) FILTER (WHERE is_credit) AS monthly_credit_count,
           count(*) FILTER (WHERE is_debit) AS monthly_debit_count,
           COALESCE(max(CASE WHEN is_credit THEN abs(amount) END), 0.0) AS monthly_max_credit_amount,
           sum(CASE WHEN is_credit THEN abs(amount) ELSE -abs(amount) END) AS monthly_net_flow,
           count(DISTINCT counterparty_id) AS monthly_unique_cp,
           count(DISTINCT CASE WHEN is_credit THEN counterparty_id END) AS monthly_unique_credit_cp,
           count(DISTINCT CASE WHEN is_debit THEN counterparty_id END) AS monthly_unique_debit_cp,
           count(*) FILTER (WHERE is_structuring) AS monthly_structuring_count,
           count(*) FILTER (WHERE is_round) AS monthly_round_count,
           count(*) FILTER (WHERE is_night) AS monthly_night_txn_count,
           count(DISTINCT txn_date) AS monthly_active_days,
           count(*) FILTER (WHERE is_upi) AS upi_n,
           count(*) FILTER (WHERE is_cash) AS cash_n,
           count(DISTINCT channel) AS monthly_unique_channels,
           count(geo_cell) AS geo_n,
           count(DISTINCT geo_cell) AS unique_geo_count,
           count(DISTINCT ip_address) AS unique_ip_count,
           count(*) FILTER (WHERE ip_address IS NOT NULL AND prev_ip IS NOT NULL AND ip_address <> prev_ip) AS ip_change_count,
           count(*) FILTER (WHERE is_atm_deposit) AS atm_deposit_count,
           avg(balance_after) AS avg_balance,
           min(balance_after) AS min_balance,
           max(balance_after) AS max_balance,
           stddev_pop(balance_after) AS balance_volatility,
           count(*) FILTER (WHERE balance_after < 500) AS near_zero_balance_count,
           count(*) FILTER (WHERE balance_after IS NOT NULL AND prev_balance IS NOT NULL
                            AND abs(balance_after - prev_balance - signed_amount) > 1.0) AS balance_mismatch_count,
           count(*) FILTER (WHERE is_ci) AS ci_n,
           count(*) FILTER (WHERE is_clt_cash) AS clt_n,
           min(ts) AS month_first_txn,
           max(ts) AS month_last_txn
    FROM ordered GROUP BY account_id, year_month
)
SELECT a.account_id, a.year_month,
       monthly_txn_count, monthly_total_amount, monthly_avg_amount, monthly_max_amount,
       monthly_credit, monthly_debit, monthly_credit_count, monthly_debit_count,
       CASE WHEN monthly_debit_count > 0
            THEN floor(monthly_credit_count * 1.0 / monthly_debit_count * 10000 + 0.5) / 10000 END AS monthly_credit_debit_ratio,
       monthly_max_credit_amount, monthly_net_flow,
       CASE WHEN greatest(monthly_credit, monthly_debit) > 0
            THEN floor(least(monthly_credit, monthly_debit) / greatest(monthly_credit, monthly_debit) * 10000 + 0.5) / 10000
            ELSE 0.0 END AS monthly_passthrough_ratio,
       monthly_unique_cp, monthly_unique_credit_cp, monthly_unique_debit_cp,
       monthly_structuring_count,
       monthly_round_count, floor(monthly_round_count * 1.0 / monthly_txn_count * 10000 + 0.5) / 10000 AS monthly_round_ratio,
       monthly_night_txn_count, floor(monthly_night_txn_count * 1.0 / monthly_txn_count * 10000 + 0.5) / 10000 AS monthly_night_txn_ratio,
       monthly_active_days, floor(monthly_txn_count * 1.0 / monthly_active_days * 10000 + 0.5) / 10000 AS monthly_txn_per_active_day,
       floor(upi_n * 1.0 / monthly_txn_count * 10000 + 0.5) / 10000 AS monthly_upi_ratio,
       floor(cash_n * 1.0 / monthly_txn_count * 10000 + 0.5) / 10000 AS monthly_cash_ratio,
       monthly_unique_channels,
       floor(geo_n * 1.0 / monthly_txn_count * 10000 + 0.5) / 10000 AS geo_frac,
       unique_geo_count, unique_ip_count, ip_change_count,
       atm_deposit_count, floor(atm_deposit_count * 1.0 / monthly_txn_count * 10000 + 0.5) / 10000 AS atm_deposit_frac,
       avg_balance, min_balance, max_balance, balance_volatility, near_zero_balance_count, balance_mismatch_count,
       floor(ci_n * 1.0 / monthly_txn_count * 10000 + 0.5) / 10000 AS ci_ratio,
       floor(clt_n * 1.0 / monthly_txn_count * 10000 + 0.5) / 10000 AS clt_cash_ratio,
       p.monthly_max_daily_txn_count, p.monthly_max_daily_amount,
       month_first_txn, month_last_txn
FROM agg a JOIN daily_peaks p ON a.account_id = p.account_id AND a.year_month = p.year_month
ORDER BY a.account_id, a.year_month
