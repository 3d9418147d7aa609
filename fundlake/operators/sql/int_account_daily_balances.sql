-- uses: stg_account_balances, int_investor_accounts
SELECT b.balance_date, ia.investor_id, ia.investor_name, ia.customer_segment, ia.risk_profile, b.account_id,
       ia.account_number, ia.account_type, ia.currency, b.opening_balance, b.closing_balance,
       b.daily_balance_change, b.daily_change_pct, b.net_deposits, b.net_withdrawals, b.net_flow,
       b.net_investment_gain, b.cumulative_deposits, b.cumulative_withdrawals, b.cumulative_investment_gain,
       CASE WHEN b.cumulative_deposits > 0
            THEN CAST(b.cumulative_investment_gain AS DOUBLE) / CAST(b.cumulative_deposits AS DOUBLE) * 100.0
            ELSE 0.0 END AS total_return_pct,
       RUN_TS AS built_at
FROM (
    SELECT *,
           sum(net_deposits) OVER w AS cumulative_deposits,
           sum(net_withdrawals) OVER w AS cumulative_withdrawals,
           sum(net_investment_gain) OVER w AS cumulative_investment_gain
    FROM stg_account_balances
    WINDOW w AS (PARTITION BY account_id ORDER BY balance_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) b
JOIN int_investor_accounts ia ON b.account_id = ia.account_id
