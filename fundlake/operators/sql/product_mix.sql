-- uses: stg_fund_metadata
SELECT risk_rating, fund_category, count(DISTINCT fund_code) AS fund_count FROM stg_fund_metadata
GROUP BY risk_rating, fund_category
