-- uses: int_fund_performance_metrics, dim_fund_managers
SELECT m.manager_key, m.manager_id, m.manager_name, m.years_experience, m.tenure_years, m.experience_level,
       m.specialization, p.funds_managed, p.total_aum_millions, p.avg_fund_aum_millions,
       p.weighted_return_1month_pct, p.weighted_return_1year_pct, p.avg_return_1month_pct, p.avg_return_1year_pct,
       p.best_fund_return_1year_pct, p.worst_fund_return_1year_pct, p.avg_volatility_1year,
       p.avg_sharpe_ratio_1year, p.avg_excess_return_1year_pct,
       CASE WHEN p.avg_return_1year_pct > 10 THEN 'Top Performer' WHEN p.avg_return_1year_pct > 5 THEN 'Above Average'
            WHEN p.avg_return_1year_pct > 0 THEN 'Average' ELSE 'Below Average' END AS performance_tier,
       p.as_of_date, RUN_TS AS built_at
FROM (
    SELECT manager_id, count(DISTINCT fund_id) AS funds_managed, sum(current_aum_millions) AS total_aum_millions,
           avg(current_aum_millions) AS avg_fund_aum_millions,
           CASE WHEN sum(current_aum_millions) = 0 THEN NULL
                ELSE sum(return_1month_pct * current_aum_millions) / sum(current_aum_millions) END
               AS weighted_return_1month_pct,
           CASE WHEN sum(current_aum_millions) = 0 THEN NULL
                ELSE sum(return_1year_pct * current_aum_millions) / sum(current_aum_millions) END
               AS weighted_return_1year_pct,
           avg(return_1month_pct) AS avg_return_1month_pct, avg(return_1year_pct) AS avg_return_1year_pct,
           max(return_1year_pct) AS best_fund_return_1year_pct, min(return_1year_pct) AS worst_fund_return_1year_pct,
           avg(volatility_1year) AS avg_volatility_1year, avg(sharpe_ratio_1year) AS avg_sharpe_ratio_1year,
           avg(excess_return_1year_pct) AS avg_excess_return_1year_pct, max(latest_date) AS as_of_date
    FROM int_fund_performance_metrics GROUP BY manager_id
) p
JOIN dim_fund_managers m ON p.manager_id = m.manager_id
