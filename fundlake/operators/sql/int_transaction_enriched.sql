-- uses: stg_transactions, int_investor_accounts, int_fund_manager_assignments
SELECT t.transaction_id, t.transaction_number, t.transaction_type, t.transaction_date, t.settlement_date,
       t.settlement_lag_days, t.transaction_status, t.channel, t.units, t.price_per_unit, t.amount, t.fees,
       t.fee_percentage, t.tax_amount, t.net_amount, ia.investor_id, ia.investor_name, ia.customer_segment,
       ia.risk_profile, ia.city, ia.state, ia.country, t.account_id, ia.account_number, ia.account_type,
       ia.currency, t.fund_id, fa.fund_code, fa.fund_name, fa.fund_category, fa.fund_type, fa.expense_ratio_bps,
       fa.manager_id, fa.manager_name,
       CASE WHEN t.transaction_type = 'BUY' THEN t.net_amount ELSE 0 END AS buy_amount,
       CASE WHEN t.transaction_type = 'SELL' THEN abs(t.net_amount) ELSE 0 END AS sell_amount,
       t.created_at, RUN_TS AS built_at
FROM stg_transactions t
JOIN int_investor_accounts ia ON t.account_id = ia.account_id
JOIN int_fund_manager_assignments fa ON t.fund_id = fa.fund_id
