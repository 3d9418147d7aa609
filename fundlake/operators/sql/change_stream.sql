SELECT *, 'INSERT' AS change_type FROM fund_transactions
