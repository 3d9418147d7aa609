WITH docs AS (
    SELECT * FROM market_feed QUALIFY file_modified_at = max(file_modified_at) OVER (PARTITION BY date)
), closes AS (
    SELECT date, e.index_name, e.value FROM (SELECT date, unnest(indices) AS e FROM docs) WHERE e.value IS NOT NULL
), span AS (
    SELECT min(date) AS f, max(date) AS l FROM market_feed
), cal AS (
    SELECT i.index_name, CAST(t.d AS DATE) AS date
    FROM (SELECT DISTINCT index_name FROM closes) i, span, unnest(generate_series(span.f, span.l, INTERVAL 1 DAY)) t(d)
    WHERE dayofweek(t.d) NOT IN (0, 6)
), j AS (
    SELECT cal.date, cal.index_name, c.value,
           last_value(c.value IGNORE NULLS) OVER (PARTITION BY cal.index_name ORDER BY cal.date
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM cal LEFT JOIN closes c ON c.date = cal.date AND c.index_name = cal.index_name
)
SELECT date, index_name, value,
       CAST(CASE WHEN value IS NULL THEN NULL WHEN prev IS NULL THEN 0
                 ELSE round((value - prev) / prev * 100, 2) END AS DECIMAL(6, 2)) AS change_percent,
       CASE WHEN value IS NULL THEN 'Market closed' END AS note
FROM j
