WITH t AS (
    SELECT * FROM investors WHERE extract_date < DATE '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY investor_id ORDER BY updated_at DESC NULLS LAST) = 1
), r AS (
    SELECT * FROM investors WHERE extract_date >= DATE '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY investor_id ORDER BY updated_at DESC NULLS LAST) = 1
)
SELECT * FROM t
UNION ALL
SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.investor_id = r.investor_id)
