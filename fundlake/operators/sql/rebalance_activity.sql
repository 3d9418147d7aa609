-- uses: fct_transactions, dim_investors
WITH d AS (
    SELECT investor_key, transaction_date, count(*) FILTER (WHERE transaction_type = 'BUY') AS buys,
           count(*) FILTER (WHERE transaction_type = 'SELL') AS sells, count(DISTINCT fund_key) AS funds,
           count(*) AS trades
    FROM fct_transactions
    WHERE transaction_status = 'COMPLETED' AND transaction_type IN ('BUY', 'SELL')
    GROUP BY investor_key, transaction_date
), p AS (
    SELECT investor_key, count(*) AS rebalance_days, min(transaction_date) AS first_rebalance_date,
           max(transaction_date) AS last_rebalance_date, avg(trades) AS avg_trades_per_rebalance
    FROM d WHERE buys > 0 AND sells > 0 AND funds >= 2 GROUP BY investor_key
)
SELECT i.investor_id, i.investor_name, i.customer_segment, p.rebalance_days, p.first_rebalance_date,
       p.last_rebalance_date,
       CASE WHEN p.rebalance_days > 1
            THEN CAST(p.last_rebalance_date - p.first_rebalance_date AS DOUBLE) / (p.rebalance_days - 1) END
           AS avg_days_between_rebalances,
       p.avg_trades_per_rebalance
FROM p JOIN dim_investors i ON p.investor_key = i.investor_key
