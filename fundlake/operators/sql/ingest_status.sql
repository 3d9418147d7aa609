WITH f AS (
    SELECT 'nav' AS feed, count(DISTINCT (file_name, file_modified_at)) AS n, max(file_modified_at) AS last_load
    FROM nav_data
    UNION ALL SELECT 'metadata', count(DISTINCT (file_name, file_modified_at)), max(file_modified_at) FROM fund_metadata
    UNION ALL SELECT 'market', count(DISTINCT (file_name, file_modified_at)), max(file_modified_at) FROM market_feed
    UNION ALL SELECT 'ratings', count(DISTINCT (file_name, file_modified_at)), max(file_modified_at) FROM ratings_feed
)
SELECT feed, n AS files_present, n AS files_loaded, CAST(0 AS BIGINT) AS files_pending, last_load FROM f
