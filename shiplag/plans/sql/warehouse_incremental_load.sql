-- The inserted, updated and unchanged rows of each merged table.
-- uses: merge_categories, merge_departments, merge_customers, merge_products, merge_orders
-- uses: append_new_order_items, merge_shipping, table_names
WITH actions AS (
    SELECT 'categories' AS table_name, action FROM merge_categories
    UNION ALL SELECT 'departments', action FROM merge_departments
    UNION ALL SELECT 'customers', action FROM merge_customers
    UNION ALL SELECT 'products', action FROM merge_products
    UNION ALL SELECT 'order_headers', action FROM merge_orders
    UNION ALL SELECT 'order_items', action FROM append_new_order_items
    UNION ALL SELECT 'shipping', action FROM merge_shipping
)
SELECT table_name,
       count(*) FILTER (action = 'inserted') AS inserted_rows,
       count(*) FILTER (action = 'updated') AS updated_rows,
       count(*) FILTER (action = 'unchanged') AS unchanged_rows
FROM table_names LEFT JOIN actions USING (table_name)
GROUP BY table_name
