SELECT * FROM fund_transactions WHERE fund_id IS NULL
