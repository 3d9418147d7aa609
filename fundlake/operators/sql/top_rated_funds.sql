-- uses: stg_ratings_data, stg_fund_metadata
SELECT r.report_date, r.vendor, r.fund_code, r.fund_name, m.fund_category, r.category_rank, r.overall_rating
FROM stg_ratings_data r JOIN stg_fund_metadata m ON r.fund_code = m.fund_code
WHERE r.overall_rating = 5
ORDER BY m.fund_category NULLS FIRST, r.category_rank NULLS LAST, r.report_date, r.vendor, r.fund_code
