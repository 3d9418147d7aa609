-- uses: stg_account_balances
WITH months AS (
    SELECT account_id, CAST(date_trunc('month', balance_date) AS DATE) AS month, count(*) AS days,
           coalesce(sum(net_flow), 0) AS net_flow,
           product(CASE WHEN opening_balance > 0 AND net_investment_gain IS NOT NULL
                        THEN greatest(0, 1 + CAST(net_investment_gain AS DOUBLE) / CAST(opening_balance AS DOUBLE))
                        ELSE 1 END) AS growth
    FROM stg_account_balances GROUP BY ALL
)
SELECT a.account_id, a.month, a.days, a.net_flow, (a.growth - 1) * 100 AS return_pct,
       (SELECT (product(b.growth) - 1) * 100 FROM months b WHERE b.account_id = a.account_id AND b.month <= a.month)
           AS cumulative_return_pct
FROM months a
