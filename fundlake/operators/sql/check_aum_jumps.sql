-- uses: stg_nav_data
SELECT fund_code, nav_date, previous_date, total_assets, previous_total_assets,
       CAST(total_assets AS DOUBLE) / CAST(previous_total_assets AS DOUBLE) - 1.0 AS change_ratio
FROM (
    SELECT fund_code, nav_date, total_assets,
           lag(nav_date) OVER (PARTITION BY fund_code ORDER BY nav_date) AS previous_date,
           lag(total_assets) OVER (PARTITION BY fund_code ORDER BY nav_date) AS previous_total_assets
    FROM stg_nav_data
)
WHERE previous_date IS NOT NULL AND previous_total_assets IS NOT NULL AND previous_total_assets > 0
  AND total_assets IS NOT NULL
  AND abs(CAST(total_assets AS DOUBLE) / CAST(previous_total_assets AS DOUBLE) - 1.0) > 0.20
