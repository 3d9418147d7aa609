SELECT a.account_id, coalesce(completed_transactions, 0) AS completed_transactions, last_transaction_date,
       coalesce(open_holdings, 0) AS open_holdings, coalesce(holdings_value, 0) AS holdings_value,
       balance_date, closing_balance
FROM (SELECT account_id FROM cur_fund_transactions UNION SELECT account_id FROM cur_fund_holdings
      UNION SELECT account_id FROM cur_account_balances) a
LEFT JOIN (
    SELECT account_id, count(*) AS completed_transactions, max(transaction_date) AS last_transaction_date
    FROM cur_fund_transactions WHERE transaction_status = 'COMPLETED' GROUP BY account_id
) t USING (account_id)
LEFT JOIN (
    SELECT account_id, count(*) AS open_holdings, sum(current_value) AS holdings_value
    FROM cur_fund_holdings WHERE units_held > 0 GROUP BY account_id
) h USING (account_id)
LEFT JOIN (
    SELECT account_id, balance_date, closing_balance FROM cur_account_balances
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY balance_date DESC, balance_id DESC) = 1
) b USING (account_id)
