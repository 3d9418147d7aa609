-- uses: int_investor_accounts
SELECT customer_segment, count(*) AS accounts, sum(total_balance) AS total_balance,
       avg(CAST(total_balance AS DOUBLE)) AS avg_balance, max(total_balance) AS max_balance
FROM int_investor_accounts GROUP BY customer_segment
