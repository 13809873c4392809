-- Y/N flags and category codes as numbers, with the first customer's Aadhaar flag.
WITH fc AS (SELECT account_id, min(customer_id) AS customer_id FROM account_holders GROUP BY account_id)
SELECT a.account_id,
       CASE a.nomination_flag WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS nomination_flag,
       CASE a.cheque_allowed WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS cheque_allowed,
       CASE a.cheque_availed WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS cheque_availed,
       CASE a.kyc_compliant WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS kyc_compliant,
       CASE a.rural_branch WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS rural_branch,
       CASE a.account_status WHEN 'active' THEN 0 WHEN 'frozen' THEN 1 END AS account_status,
       CASE a.product_family WHEN 'S' THEN 0 WHEN 'K' THEN 1 WHEN 'O' THEN 2 END AS product_family,
       CASE b.branch_type WHEN 'urban' THEN 0 WHEN 'semi-urban' THEN 1 WHEN 'rural' THEN 2 END AS branch_type,
       CASE s.scheme_code WHEN 'REGULAR' THEN 0 WHEN 'PMJDY' THEN 1 WHEN 'PMSBY' THEN 2 WHEN 'PMJJBY' THEN 3
            WHEN 'APY' THEN 4 WHEN 'SCSS' THEN 5 WHEN 'SSA' THEN 6 END AS scheme_code,
       CASE h.aadhaar_available WHEN 'Y' THEN 1 WHEN 'N' THEN 0 ELSE -1 END AS aadhaar_code
FROM bank_accounts a LEFT JOIN branches b ON a.branch_code = b.branch_code
LEFT JOIN account_schemes s ON a.account_id = s.account_id
LEFT JOIN fc ON a.account_id = fc.account_id
LEFT JOIN holders h ON fc.customer_id = h.customer_id
