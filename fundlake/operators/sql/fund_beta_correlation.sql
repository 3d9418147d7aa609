-- uses: stg_nav_data, stg_market_data
SELECT fund_code, 'SP500' AS index_name, count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN covar_samp(y, x) / var_samp(x) END AS beta,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0
            THEN covar_samp(y, x) / sqrt(var_samp(x) * var_samp(y)) END AS correlation
FROM (
    SELECT n.fund_code, CAST(n.change_percent AS DOUBLE) AS y, CAST(m.change_percent AS DOUBLE) AS x
    FROM stg_nav_data n JOIN stg_market_data m ON m.market_date = n.nav_date AND m.index_name = 'SP500'
    WHERE n.change_percent IS NOT NULL AND m.change_percent IS NOT NULL
)
GROUP BY fund_code
