-- uses: dim_investors
SELECT customer_segment, month, new_investors,
       sum(new_investors) OVER (PARTITION BY customer_segment ORDER BY month
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_investors
FROM (
    SELECT customer_segment, CAST(date_trunc('month', registration_date) AS DATE) AS month, count(*) AS new_investors
    FROM dim_investors GROUP BY 1, 2
)
