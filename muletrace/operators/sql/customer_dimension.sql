-- Customers with demographics and product balances.
SELECT h.*, p.name, p.gender, p.phone_number, p.address, p.address_last_update_date, p.passbook_last_update_date,
       p.joint_account_flag, p.nri_flag, r.loan_sum, r.cc_sum, r.ka_sum
FROM holders h LEFT JOIN holder_profiles p ON h.customer_id = p.customer_id
LEFT JOIN holder_products r ON h.customer_id = r.customer_id
