-- uses: nav_landed
SELECT date AS nav_date, upper(trim(fund_code)) AS fund_code, trim(fund_name) AS fund_name, nav,
       change_percent, total_assets,
       CAST(nav AS DOUBLE) * CAST(change_percent AS DOUBLE) / 100.0 AS nav_absolute_change,
       CAST(total_assets AS DOUBLE) / 1000000.0 AS total_assets_millions,
       source_file_name, source_file_row_number, file_content_key, file_last_modified_timestamp,
       load_timestamp, load_source,
       CASE WHEN abs(change_percent) > 10 THEN 'Unusual Movement'
            WHEN total_assets <= 0 THEN 'Invalid Assets' ELSE 'Valid' END AS data_quality_flag
FROM (
    SELECT * FROM nav_landed
    QUALIFY row_number() OVER (PARTITION BY date, upper(trim(fund_code))
                               ORDER BY file_last_modified_timestamp DESC NULLS LAST,
                                        source_file_row_number DESC NULLS LAST) = 1
)
WHERE date IS NOT NULL AND fund_code IS NOT NULL AND nav > 0 AND date <= AS_OF
