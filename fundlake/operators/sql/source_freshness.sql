WITH loads AS (
    SELECT 'investors' AS table_name, max(CAST(extract_date AS TIMESTAMP)) AS max_loaded_at FROM investors
    UNION ALL SELECT 'fund_managers', max(CAST(extract_date AS TIMESTAMP)) FROM fund_managers
    UNION ALL SELECT 'funds', max(CAST(extract_date AS TIMESTAMP)) FROM funds
    UNION ALL SELECT 'accounts', max(CAST(extract_date AS TIMESTAMP)) FROM accounts
    UNION ALL SELECT 'fund_holdings', max(CAST(extract_date AS TIMESTAMP)) FROM fund_holdings
    UNION ALL SELECT 'fund_transactions', max(CAST(extract_date AS TIMESTAMP)) FROM fund_transactions
    UNION ALL SELECT 'account_balances', max(CAST(extract_date AS TIMESTAMP)) FROM account_balances
    UNION ALL SELECT 'nav_data', max(file_modified_at AT TIME ZONE 'UTC') FROM nav_data
    UNION ALL SELECT 'fund_metadata', max(file_modified_at AT TIME ZONE 'UTC') FROM fund_metadata
    UNION ALL SELECT 'market_feed', max(file_modified_at AT TIME ZONE 'UTC') FROM market_feed
    UNION ALL SELECT 'ratings_feed', max(file_modified_at AT TIME ZONE 'UTC') FROM ratings_feed
)
SELECT table_name, max_loaded_at, (epoch_us(RUN_TS) - epoch_us(max_loaded_at)) / 3600000000.0 AS age_hours,
       CASE WHEN max_loaded_at IS NULL OR (epoch_us(RUN_TS) - epoch_us(max_loaded_at)) / 3600000000.0 > 24
            THEN 'warn' ELSE 'pass' END AS status
FROM loads
