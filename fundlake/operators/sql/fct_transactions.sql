-- uses: int_transaction_enriched, dim_investors, dim_funds, dim_dates
SELECT md5(CAST(t.transaction_id AS VARCHAR)) AS transaction_key, t.transaction_id, t.transaction_number,
       i.investor_key, f.fund_key, d.date_key AS transaction_date_key, t.account_id, t.account_number,
       t.account_type, t.transaction_type, t.transaction_date, t.settlement_date, t.settlement_lag_days,
       t.transaction_status, t.channel, t.units, t.price_per_unit, t.amount, t.fees, t.tax_amount, t.net_amount,
       t.buy_amount, t.sell_amount, t.fee_percentage, t.created_at AS transaction_created_at, RUN_TS AS built_at
FROM int_transaction_enriched t
JOIN dim_investors i ON t.investor_id = i.investor_id
JOIN dim_funds f ON t.fund_id = f.fund_id
JOIN dim_dates d ON t.transaction_date = d.date
