-- uses: stg_fund_metadata, cur_funds, stg_nav_data
WITH codes AS (SELECT DISTINCT upper(trim(fund_code)) AS code FROM cur_funds),
first_nav AS (SELECT fund_code, min(nav_date) AS first_nav FROM stg_nav_data GROUP BY fund_code),
m AS (
    SELECT md.*, c.code, f.first_nav FROM stg_fund_metadata md
    LEFT JOIN codes c ON md.fund_code = c.code LEFT JOIN first_nav f ON md.fund_code = f.fund_code
)
SELECT fund_code, 'unknown_fund' AS rule FROM m WHERE code IS NULL
UNION ALL SELECT fund_code, 'nonpositive_minimum' FROM m WHERE minimum_investment <= 0
UNION ALL SELECT fund_code, 'future_inception' FROM m WHERE inception_date > AS_OF
UNION ALL SELECT fund_code, 'inception_after_first_nav' FROM m WHERE inception_date > first_nav
