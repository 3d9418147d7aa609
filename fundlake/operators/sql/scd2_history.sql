WITH v AS (
    SELECT * EXCLUDE (extract_date) FROM fund_managers
    QUALIFY row_number() OVER (PARTITION BY manager_id, updated_at ORDER BY extract_date) = 1
), m AS (
    SELECT *,
           struct_pack(manager_code, first_name, last_name, email, years_experience, education, specialization,
                       is_active, hire_date) AS sig
    FROM v
), k AS (
    SELECT * EXCLUDE (sig, prev) FROM (
        SELECT *, lag(sig) OVER (PARTITION BY manager_id ORDER BY updated_at) AS prev FROM m
    ) WHERE prev IS NULL OR prev IS DISTINCT FROM sig
)
SELECT *, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY manager_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY manager_id ORDER BY updated_at) IS NULL AS is_current
FROM k
