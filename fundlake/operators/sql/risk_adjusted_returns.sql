-- uses: stg_nav_data, stg_funds
SELECT *, CASE WHEN stddev_change IS NOT NULL AND stddev_change <> 0 THEN avg_change / stddev_change END
          AS risk_adjusted
FROM (
    SELECT f.fund_code, f.fund_name, count(*) AS days, avg(CAST(n.change_percent AS DOUBLE)) AS avg_change,
           stddev_samp(CAST(n.change_percent AS DOUBLE)) AS stddev_change
    FROM stg_funds f JOIN stg_nav_data n ON n.fund_code = f.fund_code
    WHERE n.nav_date >= AS_OF - 90 AND n.nav_date <= AS_OF
    GROUP BY f.fund_code, f.fund_name
)
ORDER BY risk_adjusted DESC NULLS LAST, fund_code
