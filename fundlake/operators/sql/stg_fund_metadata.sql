-- uses: metadata_landed
SELECT upper(trim(fund_code)) AS fund_code, trim(fund_name) AS fund_name, TITLE(fund_category) AS fund_category,
       inception_date, trim(manager_name) AS manager_name, trim(investment_objective) AS investment_objective,
       minimum_investment, trim(dividend_frequency) AS dividend_frequency, TITLE(risk_rating) AS risk_rating,
       trim(tax_treatment) AS tax_treatment, source_file_name, source_file_row_number, file_content_key,
       file_last_modified_timestamp, load_timestamp, load_source,
       CAST(CASE risk_rating WHEN 'Low' THEN 1 WHEN 'Low-Medium' THEN 2 WHEN 'Medium' THEN 3
            WHEN 'Medium-High' THEN 4 WHEN 'High' THEN 5 END AS INTEGER) AS risk_score,
       CASE WHEN investment_objective IS NULL THEN 'Missing Objective'
            WHEN risk_rating IS NOT NULL
                 AND risk_rating NOT IN ('Low', 'Low-Medium', 'Medium', 'Medium-High', 'High')
                 THEN 'Invalid Risk Rating'
            ELSE 'Valid' END AS data_quality_flag
FROM (
    SELECT * FROM metadata_landed
    QUALIFY row_number() OVER (PARTITION BY upper(trim(fund_code))
                               ORDER BY file_last_modified_timestamp DESC NULLS LAST,
                                        source_file_row_number DESC NULLS LAST) = 1
)
WHERE fund_code IS NOT NULL AND fund_name IS NOT NULL
