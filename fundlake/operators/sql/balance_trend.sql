-- uses: fct_account_balances
SELECT balance_date, total_closing, accounts, total_closing - lag(total_closing) OVER (ORDER BY balance_date) AS change
FROM (SELECT balance_date, sum(closing_balance) AS total_closing, count(*) AS accounts
      FROM fct_account_balances GROUP BY balance_date)
