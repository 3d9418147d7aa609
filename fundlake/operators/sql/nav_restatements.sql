-- uses: stg_nav_data, stg_transactions
WITH first AS (
    SELECT upper(trim(fund_code)) AS fund_code, date AS nav_date, nav AS original_nav FROM nav_data WHERE nav > 0
    QUALIFY row_number() OVER (PARTITION BY date, upper(trim(fund_code)) ORDER BY file_modified_at, file_row DESC) = 1
)
SELECT s.fund_code, s.nav_date, first.original_nav, s.nav AS corrected_nav, s.file_last_modified_timestamp AS restated_at,
       count(t.transaction_id) AS affected_trades, count(DISTINCT t.account_id) AS affected_accounts,
       any_value(s.nav - first.original_nav)
           * coalesce(sum(CASE WHEN t.transaction_type = 'BUY' THEN t.units ELSE -t.units END), 0) AS price_impact
FROM stg_nav_data s
JOIN first ON first.fund_code = s.fund_code AND first.nav_date = s.nav_date AND first.original_nav <> s.nav
LEFT JOIN cur_funds f ON upper(trim(f.fund_code)) = s.fund_code
LEFT JOIN stg_transactions t ON t.fund_id = f.fund_id AND t.transaction_date = s.nav_date
    AND t.transaction_status = 'COMPLETED' AND t.transaction_type IN ('BUY', 'SELL')
GROUP BY s.fund_code, s.nav_date, first.original_nav, s.nav, s.file_last_modified_timestamp
