-- The rows received per day, and those without a valid date or a usable line.
-- uses: feed_rows
SELECT received_at::DATE AS received_on,
       count(*) AS row_count,
       row_count - count(order_time) AS undated_rows,
       row_count - count(*) FILTER (
           item_id <> '' AND order_id <> '' AND item_product_id <> '' AND n_quantity > 0
       ) AS unusable_lines
FROM feed_rows
GROUP BY received_on
