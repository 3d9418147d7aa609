SELECT transaction_id, count(*) AS n_rows FROM fund_transactions WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
