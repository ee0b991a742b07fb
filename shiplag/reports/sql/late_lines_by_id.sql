-- The exact late feed lines of every product and customer id.
-- uses: typed_feed
WITH late AS (FROM typed_feed WHERE delivery_status = 'Late delivery')
SELECT id_column, id, count(*) AS lines, sum(lines) OVER (PARTITION BY id_column) AS total_lines
FROM (
    SELECT 'item_product_id' AS id_column, n_item_product_id AS id
    FROM late WHERE item_product_id <> ''
    UNION ALL
    SELECT 'order_customer_id', n_order_customer_id FROM late WHERE order_customer_id <> ''
)
GROUP BY id_column, id
