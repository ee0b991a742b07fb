-- Lines, distinct orders and the unrounded mean delay per category name and region.
-- uses: order_lines
SELECT category_name, order_region AS region, count(*) AS line_count, avg(delay_days) AS delay,
       count(DISTINCT order_id) AS number_of_orders
FROM order_lines JOIN categories ON categories.id = category_id
GROUP BY ALL
