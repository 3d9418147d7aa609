SELECT 'investors' AS table_name, coalesce(max(updated_at), TIMESTAMP '1970-01-01') AS high_watermark FROM investors
UNION ALL SELECT 'fund_managers', coalesce(max(updated_at), TIMESTAMP '1970-01-01') FROM fund_managers
UNION ALL SELECT 'funds', coalesce(max(updated_at), TIMESTAMP '1970-01-01') FROM funds
UNION ALL SELECT 'accounts', coalesce(max(updated_at), TIMESTAMP '1970-01-01') FROM accounts
UNION ALL SELECT 'fund_holdings', coalesce(max(updated_at), TIMESTAMP '1970-01-01') FROM fund_holdings
UNION ALL SELECT 'fund_transactions', coalesce(max(updated_at), TIMESTAMP '1970-01-01') FROM fund_transactions
UNION ALL SELECT 'account_balances', coalesce(max(updated_at), TIMESTAMP '1970-01-01') FROM account_balances
