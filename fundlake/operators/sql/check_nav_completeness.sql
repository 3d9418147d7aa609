-- uses: cur_funds
WITH f AS (
    SELECT fund_id, upper(trim(fund_code)) AS fund_code, greatest(DATE '2024-02-01', inception_date) AS first_day
    FROM cur_funds WHERE is_active
), days AS (
    SELECT fund_id, fund_code, CAST(unnest(generate_series(first_day, DATE '2026-02-01', INTERVAL 1 DAY)) AS DATE)
           AS missing_date
    FROM f WHERE first_day <= DATE '2026-02-01'
)
SELECT * FROM days d
WHERE NOT EXISTS (SELECT 1 FROM nav_data n WHERE n.nav IS NOT NULL AND n.date = d.missing_date
                  AND upper(trim(n.fund_code)) = d.fund_code)
