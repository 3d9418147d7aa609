-- Current rows of the investors extract log: the latest updated_at per investor_id, stamped with its load time.
SELECT *, CAST(extract_date AS TIMESTAMP) AS load_timestamp
FROM investors
QUALIFY row_number() OVER (PARTITION BY investor_id ORDER BY updated_at DESC NULLS LAST) = 1
