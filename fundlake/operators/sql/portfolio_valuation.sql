-- uses: stg_fund_holdings, int_investor_accounts, stg_funds, stg_nav_data
SELECT ia.investor_id, ia.investor_name, ia.account_number, sum(h.units_held * n.nav) AS portfolio_value,
       count(*) AS holdings_valued
FROM stg_fund_holdings h
JOIN stg_funds f ON h.fund_id = f.fund_id
JOIN stg_nav_data n ON n.fund_code = f.fund_code AND n.nav_date = DATE '2026-02-01'
JOIN int_investor_accounts ia ON h.account_id = ia.account_id
GROUP BY ia.investor_id, ia.investor_name, ia.account_number
