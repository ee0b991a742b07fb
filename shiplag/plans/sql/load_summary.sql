-- The rows that a full load of the feed gives each table, and what the purge keeps of them.
-- uses: load_categories, load_departments, load_customers, load_products, table_names
-- uses: order_headers = load_orders, order_items = load_order_items, shipping = load_shipping
-- uses: orders_to_purge
WITH loaded AS (
    SELECT 'order_headers' AS table_name, id, id AS order_id FROM order_headers
    UNION ALL SELECT 'order_items', id, order_id FROM order_items
    UNION ALL SELECT 'shipping', id, order_id FROM shipping
    UNION ALL SELECT 'categories', id, NULL FROM load_categories
    UNION ALL SELECT 'departments', id, NULL FROM load_departments
    UNION ALL SELECT 'customers', id, NULL FROM load_customers
    UNION ALL SELECT 'products', id, NULL FROM load_products
)
SELECT table_name,
       count(id) AS rows_loaded,
       count(id) FILTER (year_month IS NULL) AS rows_kept,
       coalesce(sum(id) FILTER (year_month IS NULL), 0)::DECIMAL(38, 0) AS id_total
FROM table_names
LEFT JOIN loaded USING (table_name)
LEFT JOIN orders_to_purge USING (order_id)
GROUP BY table_name
