-- uses: cur_accounts, cur_investors, cur_funds, cur_fund_managers, cur_fund_holdings, cur_fund_transactions
SELECT 'orphan_accounts' AS check_name, count(*) AS issue_count FROM cur_accounts a
WHERE NOT EXISTS (SELECT 1 FROM cur_investors i WHERE i.investor_id = a.investor_id)
UNION ALL
SELECT 'orphan_funds', count(*) FROM cur_funds f
WHERE NOT EXISTS (SELECT 1 FROM cur_fund_managers m WHERE m.manager_id = f.manager_id)
UNION ALL
SELECT 'nonpositive_holdings', count(*) FROM cur_fund_holdings WHERE units_held <= 0
UNION ALL
SELECT 'orphan_transactions', count(*) FROM cur_fund_transactions t
WHERE NOT EXISTS (SELECT 1 FROM cur_accounts a WHERE a.account_id = t.account_id)
