-- uses: market_flat
SELECT date AS market_date, upper(trim(index_name)) AS index_name, upper(trim(ticker)) AS ticker,
       value AS index_value, change_percent,
       CAST(value AS DOUBLE) * CAST(change_percent AS DOUBLE) / 100.0 AS index_absolute_change,
       trim(note) AS note, source_file_name, CAST(1 AS BIGINT) AS source_file_row_number,
       CAST(NULL AS VARCHAR) AS file_content_key, file_last_modified_timestamp,
       load_timestamp AT TIME ZONE 'UTC' AS load_timestamp, 'PIPE' AS load_source,
       CASE WHEN value <= 0 THEN 'Invalid Index Value'
            WHEN abs(change_percent) > 15 THEN 'Unusual Market Movement' ELSE 'Valid' END AS data_quality_flag
FROM (
    SELECT * FROM market_flat
    QUALIFY row_number() OVER (PARTITION BY date, upper(trim(index_name))
                               ORDER BY file_last_modified_timestamp DESC NULLS LAST, element_position) = 1
)
WHERE date IS NOT NULL AND index_name IS NOT NULL AND date <= AS_OF
