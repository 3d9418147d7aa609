-- uses: stg_accounts, stg_fund_metadata
SELECT a.account_id, m.fund_code, a.total_balance, m.minimum_investment
FROM stg_accounts a JOIN stg_fund_metadata m ON a.total_balance >= m.minimum_investment
WHERE a.is_currently_active AND a.total_balance IS NOT NULL AND m.minimum_investment IS NOT NULL
