-- uses: cur_accounts
SELECT account_id, upper(trim(account_number)) AS account_number, investor_id,
       upper(trim(account_type)) AS account_type, upper(trim(account_status)) AS account_status,
       upper(trim(currency)) AS currency, opening_date, closing_date,
       CAST(coalesce(closing_date, AS_OF) - opening_date AS INTEGER) AS account_age_days, total_balance,
       created_at, updated_at, load_timestamp,
       coalesce(account_status = 'ACTIVE' AND closing_date IS NULL, false) AS is_currently_active,
       CASE WHEN total_balance < 0 THEN 'Negative Balance'
            WHEN account_status = 'CLOSED' AND total_balance > 0 THEN 'Closed with Balance'
            ELSE 'Valid' END AS data_quality_flag
FROM cur_accounts
WHERE account_id IS NOT NULL AND account_number IS NOT NULL AND investor_id IS NOT NULL
  AND account_type IN ('JOINT', 'IRA', 'CORPORATE', 'REGULAR', 'ROTH_IRA')
  AND currency IN ('USD', 'EUR', 'GBP', 'INR')
