-- uses: ratings_flat
SELECT report_date, upper(trim(vendor)) AS vendor, upper(trim(fund_code)) AS fund_code,
       trim(fund_name) AS fund_name, overall_rating, risk_score, return_score, expense_score, category_rank,
       TITLE(analyst_outlook) AS analyst_outlook,
       CAST(0.4 * return_score + 0.3 * (100 - risk_score) + 0.3 * (100 - expense_score) AS DOUBLE)
           AS composite_score,
       source_file_name, CAST(1 AS BIGINT) AS source_file_row_number, CAST(NULL AS VARCHAR) AS file_content_key,
       file_last_modified_timestamp, load_timestamp AT TIME ZONE 'UTC' AS load_timestamp, 'PIPE' AS load_source,
       CASE WHEN risk_score < 0 OR risk_score > 100 THEN 'Invalid Risk Score'
            WHEN return_score < 0 OR return_score > 100 THEN 'Invalid Return Score'
            WHEN expense_score < 0 OR expense_score > 100 THEN 'Invalid Expense Score'
            WHEN analyst_outlook IS NOT NULL
                 AND analyst_outlook NOT IN ('Positive', 'Neutral', 'Negative', 'Under Review')
                 THEN 'Invalid Outlook'
            ELSE 'Valid' END AS data_quality_flag
FROM (
    SELECT * FROM ratings_flat
    QUALIFY file_last_modified_timestamp
            = max(file_last_modified_timestamp) OVER (PARTITION BY report_date, upper(trim(vendor)))
)
WHERE report_date IS NOT NULL AND vendor IS NOT NULL AND fund_code IS NOT NULL
  AND overall_rating BETWEEN 1 AND 5
