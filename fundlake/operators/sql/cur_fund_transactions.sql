-- Current rows of the fund_transactions extract log: the latest updated_at per transaction_id, stamped with its load time.
SELECT *, CAST(extract_date AS TIMESTAMP) AS load_timestamp
FROM fund_transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST) = 1
