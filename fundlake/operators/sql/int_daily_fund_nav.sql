-- uses: stg_nav_data, int_fund_manager_assignments, stg_market_data
SELECT n.nav_date, f.fund_id, n.fund_code, f.fund_name, f.fund_category, f.fund_type, f.benchmark_index,
       f.manager_id, f.manager_name, n.nav, n.change_percent AS nav_change_pct,
       n.total_assets_millions AS aum_millions, n.nav_7day_ma, n.nav_30day_ma, m.index_name AS benchmark_name,
       m.change_percent AS benchmark_change_pct,
       CAST(n.change_percent AS DOUBLE) - coalesce(CAST(m.change_percent AS DOUBLE), 0.0) AS excess_return_pct,
       RUN_TS AS built_at
FROM (
    SELECT nav_date, fund_code, nav, change_percent, total_assets_millions,
           CAST(avg(nav) OVER (PARTITION BY fund_code ORDER BY nav_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
                AS DOUBLE) AS nav_7day_ma,
           CAST(avg(nav) OVER (PARTITION BY fund_code ORDER BY nav_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
                AS DOUBLE) AS nav_30day_ma
    FROM stg_nav_data
) n
JOIN int_fund_manager_assignments f ON n.fund_code = f.fund_code
LEFT JOIN stg_market_data m ON n.nav_date = m.market_date AND f.benchmark_index = m.index_name
