SELECT 'investors' AS table_name, count(*) AS row_count FROM investors
UNION ALL SELECT 'fund_managers', count(*) FROM fund_managers
UNION ALL SELECT 'funds', count(*) FROM funds
UNION ALL SELECT 'accounts', count(*) FROM accounts
UNION ALL SELECT 'fund_holdings', count(*) FROM fund_holdings
UNION ALL SELECT 'fund_transactions', count(*) FROM fund_transactions
UNION ALL SELECT 'account_balances', count(*) FROM account_balances
UNION ALL SELECT 'nav_data', count(*) FROM nav_data
UNION ALL SELECT 'fund_metadata', count(*) FROM fund_metadata
UNION ALL SELECT 'market_feed', count(*) FROM market_feed
UNION ALL SELECT 'ratings_feed', count(*) FROM ratings_feed
