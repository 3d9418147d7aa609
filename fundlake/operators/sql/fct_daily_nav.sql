-- uses: int_daily_fund_nav, dim_funds, dim_dates
SELECT md5(CAST(n.fund_id AS VARCHAR) || '-' || CAST(n.nav_date AS VARCHAR)) AS daily_nav_key, f.fund_key,
       d.date_key AS nav_date_key, n.nav_date, n.nav, n.nav_change_pct, n.aum_millions, n.nav_7day_ma,
       n.nav_30day_ma, n.benchmark_name, n.benchmark_change_pct, n.excess_return_pct, RUN_TS AS built_at
FROM int_daily_fund_nav n
JOIN dim_funds f ON n.fund_id = f.fund_id
JOIN dim_dates d ON n.nav_date = d.date
