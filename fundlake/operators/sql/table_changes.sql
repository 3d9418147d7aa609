WITH s1 AS (
    SELECT * FROM fund_transactions WHERE extract_date <= DATE '2025-12-31'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST) = 1
), s2 AS (
    SELECT * FROM fund_transactions WHERE extract_date <= DATE '2026-02-01'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST) = 1
)
SELECT s2.*, CASE WHEN s1.transaction_id IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS change_type
FROM s2 LEFT JOIN s1 ON s1.transaction_id = s2.transaction_id
WHERE s1.transaction_id IS NULL
   OR row(s1.transaction_number, s1.account_id, s1.fund_id, s1.transaction_type, s1.transaction_date,
          s1.settlement_date, s1.units, s1.price_per_unit, s1.amount, s1.fees, s1.tax_amount, s1.net_amount,
          s1.transaction_status, s1.channel, s1.notes, s1.created_at, s1.updated_at)
      IS DISTINCT FROM
      row(s2.transaction_number, s2.account_id, s2.fund_id, s2.transaction_type, s2.transaction_date,
          s2.settlement_date, s2.units, s2.price_per_unit, s2.amount, s2.fees, s2.tax_amount, s2.net_amount,
          s2.transaction_status, s2.channel, s2.notes, s2.created_at, s2.updated_at)
UNION ALL
SELECT s1.*, 'DELETE' FROM s1 WHERE NOT EXISTS (SELECT 1 FROM s2 WHERE s2.transaction_id = s1.transaction_id)
