-- uses: fct_transactions
SELECT year(transaction_date) AS year, quarter(transaction_date) AS quarter, sum(fees) AS total_fees,
       count(*) AS transactions, avg(fee_percentage) AS avg_fee_pct
FROM fct_transactions WHERE transaction_status = 'COMPLETED' GROUP BY 1, 2
