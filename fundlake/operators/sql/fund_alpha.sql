-- uses: stg_nav_data, stg_funds, stg_market_data
SELECT f.fund_code, f.fund_name, n.change_percent AS fund_change, m.change_percent AS sp500_change,
       n.change_percent - m.change_percent AS alpha
FROM stg_funds f
JOIN stg_nav_data n ON n.fund_code = f.fund_code AND n.nav_date = DATE '2026-01-30'
JOIN stg_market_data m ON m.market_date = n.nav_date AND m.index_name = 'SP500' AND m.change_percent IS NOT NULL
ORDER BY alpha DESC, f.fund_code
