-- uses: cur_fund_holdings
SELECT holding_id, account_id, fund_id, units_held, average_cost_per_unit, current_value,
       last_transaction_date, units_held * average_cost_per_unit AS cost_basis,
       current_value - units_held * average_cost_per_unit AS unrealized_gain_loss,
       CASE WHEN units_held * average_cost_per_unit IS NULL OR units_held * average_cost_per_unit = 0 THEN 0.0
            ELSE CAST(current_value - units_held * average_cost_per_unit AS DOUBLE)
                 / CAST(units_held * average_cost_per_unit AS DOUBLE) * 100.0 END AS unrealized_return_pct,
       created_at, updated_at, load_timestamp,
       CASE WHEN average_cost_per_unit <= 0 THEN 'Invalid Cost Basis' ELSE 'Valid' END AS data_quality_flag
FROM cur_fund_holdings
WHERE holding_id IS NOT NULL AND account_id IS NOT NULL AND fund_id IS NOT NULL AND units_held > 0
  AND current_value > 0
