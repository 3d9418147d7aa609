-- uses: stg_fund_metadata, latest_rating
SELECT m.fund_code, m.fund_name, m.fund_category, m.risk_rating, m.risk_score, m.dividend_frequency, r.overall_rating,
       r.category_rank
FROM stg_fund_metadata m LEFT JOIN latest_rating r ON m.fund_code = r.fund_code
WHERE r.overall_rating >= 4 AND m.risk_score <= 3
ORDER BY r.category_rank NULLS LAST, m.fund_code
