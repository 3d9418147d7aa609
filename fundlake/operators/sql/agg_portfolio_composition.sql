-- uses: stg_fund_holdings, int_investor_accounts, dim_funds
SELECT investor_id, investor_name, customer_segment, risk_profile, fund_category, holdings_count,
       funds_in_category, total_value, total_cost_basis, total_unrealized_gain_loss, avg_unrealized_return_pct,
       RUN_TS AS built_at, portfolio_total_value,
       CASE WHEN portfolio_total_value = 0 THEN NULL
            ELSE CAST(total_value AS DOUBLE) / CAST(portfolio_total_value AS DOUBLE) * 100.0 END AS pct_of_portfolio,
       CASE WHEN total_unrealized_gain_loss > 0 THEN 'Profitable' WHEN total_unrealized_gain_loss < 0 THEN 'Loss'
            ELSE 'Break-even' END AS performance_status
FROM (
    SELECT *, sum(total_value) OVER (PARTITION BY investor_id) AS portfolio_total_value
    FROM (
        SELECT ia.investor_id, ia.investor_name, ia.customer_segment, ia.risk_profile, f.fund_category,
               count(DISTINCT h.holding_id) AS holdings_count, count(DISTINCT h.fund_id) AS funds_in_category,
               sum(h.current_value) AS total_value, sum(h.cost_basis) AS total_cost_basis,
               sum(h.unrealized_gain_loss) AS total_unrealized_gain_loss,
               avg(h.unrealized_return_pct) AS avg_unrealized_return_pct
        FROM stg_fund_holdings h
        JOIN int_investor_accounts ia ON h.account_id = ia.account_id
        JOIN dim_funds f ON h.fund_id = f.fund_id
        GROUP BY ia.investor_id, ia.investor_name, ia.customer_segment, ia.risk_profile, f.fund_category
    )
)
