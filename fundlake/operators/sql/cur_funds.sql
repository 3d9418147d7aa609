-- Current rows of the funds extract log: the latest updated_at per fund_id, stamped with its load time.
SELECT *, CAST(extract_date AS TIMESTAMP) AS load_timestamp
FROM funds
QUALIFY row_number() OVER (PARTITION BY fund_id ORDER BY updated_at DESC NULLS LAST) = 1
