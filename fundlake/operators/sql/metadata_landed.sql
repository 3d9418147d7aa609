-- Fund-metadata feed rows with lineage columns.
SELECT fund_code, fund_name, fund_category, inception_date, manager_name, investment_objective,
       minimum_investment, dividend_frequency, risk_rating, tax_treatment,
       file_name AS source_file_name, file_row AS source_file_row_number,
       md5(file_name || '@' || CAST(epoch_us(file_modified_at) AS VARCHAR)) AS file_content_key,
       file_modified_at AS file_last_modified_timestamp,
       file_modified_at AT TIME ZONE 'UTC' AS load_timestamp, 'PIPE' AS load_source
FROM fund_metadata
