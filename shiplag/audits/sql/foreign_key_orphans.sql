-- Every row and column whose value is not an id of the parent table.
SELECT 'products' AS table_name, 'category_id' AS column_name, id AS row_id,
       category_id AS missing_id
FROM products WHERE category_id NOT IN (SELECT id FROM categories)
UNION ALL
SELECT 'products', 'department_id', id, department_id
FROM products WHERE department_id NOT IN (SELECT id FROM departments)
UNION ALL
SELECT 'order_headers', 'customer_id', id, customer_id
FROM order_headers WHERE customer_id NOT IN (SELECT id FROM customers)
UNION ALL
SELECT 'order_items', 'order_id', id, order_id
FROM order_items WHERE order_id NOT IN (SELECT id FROM order_headers)
UNION ALL
SELECT 'order_items', 'product_id', id, product_id
FROM order_items WHERE product_id NOT IN (SELECT id FROM products)
UNION ALL
SELECT 'shipping', 'order_id', id, order_id
FROM shipping WHERE order_id NOT IN (SELECT id FROM order_headers)
