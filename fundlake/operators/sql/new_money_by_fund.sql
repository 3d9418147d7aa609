-- uses: fct_transactions, dim_funds
SELECT f.fund_code, CAST(date_trunc('month', t.transaction_date) AS DATE) AS month, sum(t.buy_amount) AS buys,
       sum(t.sell_amount) AS sells, sum(t.buy_amount) - sum(t.sell_amount) AS net_new_money
FROM fct_transactions t JOIN dim_funds f ON t.fund_key = f.fund_key
WHERE t.transaction_status = 'COMPLETED'
GROUP BY 1, 2
