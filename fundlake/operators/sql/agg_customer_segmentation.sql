-- uses: dim_investors, fct_transactions, fct_account_balances
SELECT i.investor_key, i.investor_id, i.investor_name, i.customer_segment, i.risk_profile, i.age,
       i.registration_date, i.city, i.state, i.country, coalesce(tx.total_transactions, 0) AS total_transactions,
       coalesce(tx.lifetime_value, 0) AS lifetime_value, tx.last_transaction_date, tx.first_transaction_date,
       coalesce(tx.avg_transaction_value, 0.0) AS avg_transaction_value,
       coalesce(tx.funds_invested_in, 0) AS funds_invested_in, coalesce(b.current_balance, 0) AS current_balance,
       coalesce(b.avg_balance, 0.0) AS avg_balance, coalesce(b.total_return_pct, 0.0) AS total_return_pct,
       CAST(AS_OF - tx.last_transaction_date AS INTEGER) AS days_since_last_transaction,
       CAST(AS_OF - i.registration_date AS INTEGER) AS days_as_customer,
       CASE WHEN coalesce(tx.total_transactions, 0) >= 50 THEN 'Very Active'
            WHEN coalesce(tx.total_transactions, 0) >= 20 THEN 'Active'
            WHEN coalesce(tx.total_transactions, 0) >= 5 THEN 'Moderate' ELSE 'Occasional' END AS activity_level,
       CASE WHEN coalesce(b.current_balance, 0) >= 100000 THEN 'High Value'
            WHEN coalesce(b.current_balance, 0) >= 50000 THEN 'Medium Value'
            WHEN coalesce(b.current_balance, 0) >= 10000 THEN 'Growing' ELSE 'Starter' END AS value_tier,
       CASE WHEN AS_OF - tx.last_transaction_date <= 30 THEN 'Active'
            WHEN AS_OF - tx.last_transaction_date <= 90 THEN 'At Risk'
            WHEN AS_OF - tx.last_transaction_date <= 180 THEN 'Dormant' ELSE 'Churned' END AS engagement_status,
       RUN_TS AS built_at
FROM dim_investors i
LEFT JOIN (
    SELECT investor_key, count(*) AS total_transactions, sum(net_amount) AS lifetime_value,
           avg(CAST(net_amount AS DOUBLE)) AS avg_transaction_value, min(transaction_date) AS first_transaction_date,
           max(transaction_date) AS last_transaction_date, count(DISTINCT fund_key) AS funds_invested_in
    FROM fct_transactions WHERE transaction_status = 'COMPLETED' GROUP BY investor_key
) tx ON i.investor_key = tx.investor_key
LEFT JOIN (
    SELECT investor_key, max(closing_balance) AS current_balance, avg(CAST(closing_balance AS DOUBLE)) AS avg_balance,
           max(total_return_pct) AS total_return_pct
    FROM fct_account_balances WHERE balance_date >= AS_OF - 30 GROUP BY investor_key
) b ON i.investor_key = b.investor_key
