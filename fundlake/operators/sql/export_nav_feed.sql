-- uses: stg_nav_data
SELECT 'nav-data/nav_' || strftime(nav_date, '%Y-%m-%d') || '.csv' AS file_name, count(*) AS row_count,
       'written' AS status
FROM stg_nav_data GROUP BY 1
