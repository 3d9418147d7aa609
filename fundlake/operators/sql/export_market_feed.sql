-- uses: stg_market_data
SELECT 'market-data/market_' || strftime(market_date, '%Y-%m-%d') || '.json' AS file_name, count(*) AS row_count,
       'written' AS status
FROM stg_market_data GROUP BY 1
