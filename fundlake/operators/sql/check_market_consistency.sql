-- uses: stg_market_data
WITH r AS (
    SELECT market_date, index_name, index_value, change_percent, note,
           last_value(index_value IGNORE NULLS) OVER (PARTITION BY index_name ORDER BY market_date
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM stg_market_data
)
SELECT market_date, index_name, 'weekend' AS rule FROM r WHERE dayofweek(market_date) IN (0, 6)
UNION ALL
SELECT market_date, index_name, 'missing_without_note' FROM r
WHERE index_value IS NULL AND NOT coalesce(trim(note) = 'Market closed', false)
UNION ALL
SELECT market_date, index_name, 'change_mismatch' FROM r
WHERE index_value IS NOT NULL AND change_percent IS NOT NULL AND prev IS NOT NULL AND prev <> 0
  AND abs(change_percent - CAST(round((index_value - prev) / prev * 100, 2) AS DECIMAL(12, 2))) > 0.01
