-- uses: stg_ratings_data, cur_funds
WITH active AS (SELECT DISTINCT upper(trim(fund_code)) AS code FROM cur_funds WHERE is_active),
n AS (SELECT count(*) AS n_active FROM active),
per AS (
    SELECT r.vendor, r.report_date, count(DISTINCT r.fund_code) AS rated_funds,
           count(DISTINCT CASE WHEN a.code IS NULL THEN r.fund_code END) AS unknown_funds,
           count(DISTINCT CASE WHEN a.code IS NOT NULL THEN r.fund_code END) AS known_rated,
           count(*) FILTER (WHERE r.risk_score < 0 OR r.risk_score > 100 OR r.return_score < 0 OR r.return_score > 100
                            OR r.expense_score < 0 OR r.expense_score > 100) AS out_of_range_rows
    FROM stg_ratings_data r LEFT JOIN active a ON r.fund_code = a.code
    GROUP BY r.vendor, r.report_date
)
SELECT vendor, report_date, rated_funds, unknown_funds,
       CASE WHEN n_active > 0 THEN CAST(known_rated AS DOUBLE) / n_active * 100.0 END AS coverage_pct,
       coalesce(CAST(known_rated AS DOUBLE) / n_active * 100.0 BETWEEN 60 AND 80, false) AS coverage_ok,
       report_date < AS_OF - 90 AS is_stale, out_of_range_rows
FROM per, n
