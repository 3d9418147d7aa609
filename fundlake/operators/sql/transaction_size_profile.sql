-- uses: fct_transactions
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, transaction_type, channel,
       count(*) AS transactions, sum(amount) AS total_amount, avg(CAST(amount AS DOUBLE)) AS avg_amount,
       stddev_samp(CAST(amount AS DOUBLE)) AS stddev_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM fct_transactions WHERE transaction_status = 'COMPLETED'
GROUP BY 1, 2, 3
