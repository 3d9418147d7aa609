-- uses: agg_customer_segmentation
SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC, investor_id) AS INTEGER) AS rank, investor_id,
       investor_name, customer_segment, lifetime_value, total_transactions
FROM agg_customer_segmentation
ORDER BY lifetime_value DESC, investor_id
LIMIT 10
