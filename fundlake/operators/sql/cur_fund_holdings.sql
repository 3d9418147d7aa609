-- Current rows of the fund_holdings extract log: the latest updated_at per holding_id, stamped with its load time.
SELECT *, CAST(extract_date AS TIMESTAMP) AS load_timestamp
FROM fund_holdings
QUALIFY row_number() OVER (PARTITION BY holding_id ORDER BY updated_at DESC NULLS LAST) = 1
