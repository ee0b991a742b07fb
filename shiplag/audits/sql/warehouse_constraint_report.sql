-- The rows of each table that break each rule.
-- uses: table_names
WITH flagged (table_name, "unique", not_null, range, foreign_key) AS (
    SELECT 'categories', count(*) OVER (PARTITION BY id) > 1, id || category_name IS NULL,
           false, false
    FROM categories
    UNION ALL
    SELECT 'departments', count(*) OVER (PARTITION BY id) > 1, id || department_name IS NULL,
           false, false
    FROM departments
    UNION ALL
    SELECT 'customers', count(*) OVER (PARTITION BY id) > 1,
           id || segment || city || state || country || market IS NULL, false, false
    FROM customers
    UNION ALL
    SELECT 'products', count(*) OVER (PARTITION BY id) > 1,
           product_name || id || category_id || department_id || product_price IS NULL,
           product_price < 0,
           category_id NOT IN (SELECT id FROM categories)
               OR department_id NOT IN (SELECT id FROM departments)
    FROM products
    UNION ALL
    SELECT 'order_headers', count(*) OVER (PARTITION BY id) > 1,
           order_date || order_status || id || customer_id IS NULL, false,
           customer_id NOT IN (SELECT id FROM customers)
    FROM order_headers
    UNION ALL
    SELECT 'order_items', count(*) OVER (PARTITION BY id) > 1,
           '' || id || order_id || product_id || quantity IS NULL, quantity <= 0,
           order_id NOT IN (SELECT id FROM order_headers)
               OR product_id NOT IN (SELECT id FROM products)
    FROM order_items
    UNION ALL
    SELECT 'shipping',
           count(*) OVER (PARTITION BY id) > 1 OR count(*) OVER (PARTITION BY order_id) > 1,
           shipping_mode || delivery_status || id || order_id || late_delivery_risk IS NULL, false,
           order_id NOT IN (SELECT id FROM order_headers)
    FROM shipping
),
totals AS (
    SELECT table_name, coalesce(sum(COLUMNS(* EXCLUDE (table_name))::INTEGER), 0)::BIGINT AS "\0"
    FROM table_names LEFT JOIN flagged USING (table_name)
    GROUP BY table_name
)
FROM totals UNPIVOT (violations FOR rule IN ("unique", not_null, range, foreign_key))
