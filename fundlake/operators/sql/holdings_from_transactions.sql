-- uses: stg_transactions
SELECT account_id, fund_id,
       sum(CASE WHEN transaction_type IN ('BUY', 'TRANSFER_IN') THEN units
                WHEN transaction_type IN ('SELL', 'TRANSFER_OUT') THEN -units ELSE 0 END) AS units_held,
       CASE WHEN sum(CASE WHEN transaction_type = 'BUY' AND price_per_unit IS NOT NULL THEN units END) <> 0
            THEN CAST(sum(CASE WHEN transaction_type = 'BUY' AND price_per_unit IS NOT NULL
                               THEN units * price_per_unit END) AS DOUBLE)
                 / CAST(sum(CASE WHEN transaction_type = 'BUY' AND price_per_unit IS NOT NULL THEN units END) AS DOUBLE)
       END AS average_cost_per_unit,
       max(transaction_date) AS last_transaction_date
FROM stg_transactions
WHERE transaction_status = 'COMPLETED' AND units IS NOT NULL
GROUP BY account_id, fund_id
