-- Current rows of the account_balances extract log: the latest updated_at per balance_id, stamped with its load time.
SELECT *, CAST(extract_date AS TIMESTAMP) AS load_timestamp
FROM account_balances
QUALIFY row_number() OVER (PARTITION BY balance_id ORDER BY updated_at DESC NULLS LAST) = 1
