-- uses: stg_ratings_data
SELECT 'ratings-data/fund_ratings_' || strftime(report_date, '%Y-%m') || '_'
       || regexp_replace(vendor, '[^A-Za-z0-9]', '_', 'g') || '.json' AS file_name,
       count(*) AS row_count, 'written' AS status
FROM stg_ratings_data GROUP BY 1
