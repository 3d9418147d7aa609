-- Current rows of the fund_managers extract log: the latest updated_at per manager_id, stamped with its load time.
SELECT *, CAST(extract_date AS TIMESTAMP) AS load_timestamp
FROM fund_managers
QUALIFY row_number() OVER (PARTITION BY manager_id ORDER BY updated_at DESC NULLS LAST) = 1
