-- uses: stg_investors, stg_accounts
SELECT i.investor_id, i.full_name AS investor_name, i.email, i.age, i.registration_date, i.kyc_status,
       i.risk_profile, i.customer_segment, i.city, i.state, i.country, a.account_id, a.account_number,
       a.account_type, a.account_status, a.currency, a.opening_date, a.closing_date, a.total_balance,
       a.account_age_days, a.is_currently_active,
       CAST(a.opening_date - i.registration_date AS INTEGER) AS days_to_first_account, RUN_TS AS built_at
FROM stg_investors i JOIN stg_accounts a ON i.investor_id = a.investor_id
