-- uses: fct_transactions, dim_investors, dim_dates
SELECT w.year, w.week_of_year, w.week_start_date, w.week_end_date, w.investor_key, i.investor_id,
       i.investor_name, i.customer_segment, i.risk_profile, i.city, i.state, i.country, w.transaction_count,
       w.buy_count, w.sell_count, w.active_accounts, w.funds_transacted, w.total_deposits, w.total_withdrawals,
       w.net_flow, w.total_fees_paid,
       CASE WHEN w.net_flow > 0 THEN 'Net Depositor' WHEN w.net_flow < 0 THEN 'Net Withdrawer' ELSE 'Neutral' END
           AS investor_flow_type,
       w.avg_transaction_size, RUN_TS AS built_at
FROM (
    SELECT d.year, d.week_of_year, t.investor_key, min(t.transaction_date) AS week_start_date,
           max(t.transaction_date) AS week_end_date, count(DISTINCT t.transaction_id) AS transaction_count,
           count(DISTINCT CASE WHEN t.transaction_type = 'BUY' THEN t.transaction_id END) AS buy_count,
           count(DISTINCT CASE WHEN t.transaction_type = 'SELL' THEN t.transaction_id END) AS sell_count,
           count(DISTINCT t.account_id) AS active_accounts, count(DISTINCT t.fund_key) AS funds_transacted,
           sum(t.buy_amount) AS total_deposits, sum(t.sell_amount) AS total_withdrawals,
           sum(t.net_amount) AS net_flow, sum(t.fees) AS total_fees_paid,
           avg(CAST(t.amount AS DOUBLE)) AS avg_transaction_size
    FROM fct_transactions t JOIN dim_dates d ON t.transaction_date_key = d.date_key
    WHERE t.transaction_status = 'COMPLETED'
    GROUP BY d.year, d.week_of_year, t.investor_key
) w
JOIN dim_investors i ON w.investor_key = i.investor_key
