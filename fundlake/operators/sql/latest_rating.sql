-- uses: stg_ratings_data
SELECT * FROM stg_ratings_data
QUALIFY row_number() OVER (PARTITION BY fund_code ORDER BY report_date DESC NULLS LAST, vendor DESC NULLS LAST,
                           overall_rating DESC NULLS LAST, composite_score DESC NULLS LAST) = 1
