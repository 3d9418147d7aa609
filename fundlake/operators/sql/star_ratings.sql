-- uses: stg_ratings_data, stg_fund_metadata
SELECT report_date, vendor, fund_code, fund_category, composite_score, percentile,
       CASE WHEN percentile < 0.10 THEN 1 WHEN percentile < 0.325 THEN 2 WHEN percentile < 0.675 THEN 3
            WHEN percentile < 0.90 THEN 4 ELSE 5 END AS stars
FROM (
    SELECT r.report_date, r.vendor, r.fund_code, m.fund_category, r.composite_score,
           percent_rank() OVER (PARTITION BY r.report_date, r.vendor, m.fund_category ORDER BY r.composite_score)
               AS percentile
    FROM stg_ratings_data r JOIN stg_fund_metadata m ON r.fund_code = m.fund_code
    WHERE r.composite_score IS NOT NULL
)
