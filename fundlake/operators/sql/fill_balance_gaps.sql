-- uses: stg_account_balances
WITH span AS (
    SELECT account_id, min(balance_date) AS f, max(balance_date) AS l FROM stg_account_balances GROUP BY account_id
), days AS (
    SELECT account_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span
), j AS (
    SELECT days.account_id AS acc, days.d, b.balance_date, b.opening_balance, b.closing_balance, b.net_deposits,
           b.net_withdrawals, b.net_investment_gain,
           last_value(CASE WHEN b.balance_date IS NOT NULL THEN struct_pack(v := b.closing_balance) END IGNORE NULLS)
               OVER (PARTITION BY days.account_id ORDER BY days.d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS carried
    FROM days LEFT JOIN stg_account_balances b ON b.account_id = days.account_id AND b.balance_date = days.d
)
SELECT acc AS account_id, d AS balance_date,
       CASE WHEN balance_date IS NULL THEN carried.v ELSE opening_balance END AS opening_balance,
       CASE WHEN balance_date IS NULL THEN carried.v ELSE closing_balance END AS closing_balance,
       CASE WHEN balance_date IS NULL THEN 0 ELSE net_deposits END AS net_deposits,
       CASE WHEN balance_date IS NULL THEN 0 ELSE net_withdrawals END AS net_withdrawals,
       CASE WHEN balance_date IS NULL THEN 0 ELSE net_investment_gain END AS net_investment_gain,
       balance_date IS NULL AS is_filled
FROM j
