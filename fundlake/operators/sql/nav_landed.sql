-- NAV feed rows with lineage columns.
SELECT date, fund_code, fund_name, nav, change_percent, total_assets,
       file_name AS source_file_name, file_row AS source_file_row_number,
       md5(file_name || '@' || CAST(epoch_us(file_modified_at) AS VARCHAR)) AS file_content_key,
       file_modified_at AS file_last_modified_timestamp,
       file_modified_at AT TIME ZONE 'UTC' AS load_timestamp, 'PIPE' AS load_source
FROM nav_data
