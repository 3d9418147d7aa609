-- uses: stg_nav_data
SELECT a.fund_code, a.nav_date, a.nav, b.nav_date AS base_date, b.nav AS base_nav,
       (CAST(a.nav AS DOUBLE) / CAST(b.nav AS DOUBLE) - 1.0) * 100.0 AS return_pct
FROM stg_nav_data a
ASOF LEFT JOIN (SELECT fund_code, nav_date + 30 AS shifted, nav_date, nav FROM stg_nav_data) b
    ON a.fund_code = b.fund_code AND a.nav_date >= b.shifted
