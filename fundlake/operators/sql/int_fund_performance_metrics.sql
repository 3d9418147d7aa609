-- uses: int_daily_fund_nav
SELECT fund_id, fund_code, fund_name, fund_category, manager_id, manager_name, latest_date, current_nav,
       current_aum_millions, return_1week_pct, return_1month_pct, return_3month_pct, return_1year_pct,
       volatility_1month, volatility_1year, excess_return_1month_pct, excess_return_1year_pct,
       CASE WHEN volatility_1year > 0 THEN return_1year_pct / volatility_1year ELSE 0.0 END AS sharpe_ratio_1year,
       RUN_TS AS built_at
FROM (
    SELECT fund_id, fund_code, fund_name, fund_category, manager_id, manager_name,
           max(nav_date) AS latest_date,
           max(CASE WHEN nav_date = latest THEN nav END) AS current_nav,
           max(CASE WHEN nav_date = latest THEN aum_millions END) AS current_aum_millions,
           avg(CASE WHEN nav_date >= AS_OF - 7 THEN CAST(nav_change_pct AS DOUBLE) END) AS return_1week_pct,
           avg(CASE WHEN nav_date >= AS_OF - 30 THEN CAST(nav_change_pct AS DOUBLE) END) AS return_1month_pct,
           avg(CASE WHEN nav_date >= AS_OF - 90 THEN CAST(nav_change_pct AS DOUBLE) END) AS return_3month_pct,
           avg(CASE WHEN nav_date >= AS_OF - 365 THEN CAST(nav_change_pct AS DOUBLE) END) AS return_1year_pct,
           stddev_samp(CASE WHEN nav_date >= AS_OF - 30 THEN CAST(nav_change_pct AS DOUBLE) END) AS volatility_1month,
           stddev_samp(CASE WHEN nav_date >= AS_OF - 365 THEN CAST(nav_change_pct AS DOUBLE) END) AS volatility_1year,
           avg(CASE WHEN nav_date >= AS_OF - 30 THEN excess_return_pct END) AS excess_return_1month_pct,
           avg(CASE WHEN nav_date >= AS_OF - 365 THEN excess_return_pct END) AS excess_return_1year_pct
    FROM (SELECT *, max(nav_date) OVER (PARTITION BY fund_id) AS latest FROM int_daily_fund_nav)
    GROUP BY fund_id, fund_code, fund_name, fund_category, manager_id, manager_name
)
