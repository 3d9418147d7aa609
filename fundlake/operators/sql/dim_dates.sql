-- Calendar from 2020-01-01 through 2030-12-30.
SELECT md5(CAST(d AS VARCHAR)) AS date_key, d AS date, year(d) AS year, quarter(d) AS quarter, month(d) AS month,
       weekofyear(d) AS week_of_year, day(d) AS day_of_month, dayofweek(d) AS day_of_week,
       dayofyear(d) AS day_of_year, monthname(d) AS month_name, strftime(d, '%b') AS month_name_short,
       dayname(d) AS day_name, strftime(d, '%a') AS day_name_short, dayofweek(d) IN (0, 6) AS is_weekend,
       dayofweek(d) NOT IN (0, 6) AS is_weekday, year(d) AS fiscal_year, quarter(d) AS fiscal_quarter,
       d = AS_OF AS is_today, d = AS_OF - 1 AS is_yesterday, d >= AS_OF - 7 AS is_last_7_days,
       d >= AS_OF - 30 AS is_last_30_days, d >= AS_OF - 90 AS is_last_90_days, RUN_TS AS built_at
FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY))
