SELECT 'fund_transactions' AS table_name, count(*) AS pending_rows, count(*) > 0 AS has_pending,
       min(extract_date) AS first_pending, max(extract_date) AS last_pending
FROM fund_transactions WHERE extract_date > DATE '2026-01-25'
UNION ALL
SELECT 'fund_holdings', count(*), count(*) > 0, min(extract_date), max(extract_date)
FROM fund_holdings WHERE extract_date > DATE '2026-01-25'
UNION ALL
SELECT 'account_balances', count(*), count(*) > 0, min(extract_date), max(extract_date)
FROM account_balances WHERE extract_date > DATE '2026-01-25'
