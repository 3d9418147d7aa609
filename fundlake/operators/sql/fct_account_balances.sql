-- uses: int_account_daily_balances, dim_investors, dim_dates
SELECT md5(CAST(b.account_id AS VARCHAR) || '-' || CAST(b.balance_date AS VARCHAR)) AS account_balance_key,
       i.investor_key, d.date_key AS balance_date_key, b.account_id, b.account_number, b.account_type, b.currency,
       b.balance_date, b.opening_balance, b.closing_balance, b.daily_balance_change, b.daily_change_pct,
       b.net_deposits, b.net_withdrawals, b.net_flow, b.net_investment_gain, b.cumulative_deposits,
       b.cumulative_withdrawals, b.cumulative_investment_gain, b.total_return_pct, RUN_TS AS built_at
FROM int_account_daily_balances b
JOIN dim_investors i ON b.investor_id = i.investor_id
JOIN dim_dates d ON b.balance_date = d.date
