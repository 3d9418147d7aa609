-- uses: stg_nav_data
SELECT nav_date, sum(total_assets) AS total_assets, count(*) AS fund_count FROM stg_nav_data GROUP BY nav_date
