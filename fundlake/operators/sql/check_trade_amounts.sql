-- uses: stg_transactions
SELECT transaction_id, transaction_type, amount, units * price_per_unit AS expected_amount,
       abs(amount) - units * price_per_unit AS difference
FROM stg_transactions
WHERE transaction_type IN ('BUY', 'SELL') AND units IS NOT NULL AND price_per_unit IS NOT NULL AND amount IS NOT NULL
  AND abs(abs(amount) - units * price_per_unit) > 0.01
