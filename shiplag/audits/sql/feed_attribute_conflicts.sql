-- The ids with more than one value of an attribute.
-- uses: feed_rows
WITH facts AS (
    SELECT CASE WHEN attribute = 'category_name' THEN 'category_id'
                WHEN attribute = 'department_name' THEN 'department_id'
                WHEN attribute LIKE 'customer%' OR attribute = 'market' THEN 'customer_id'
                WHEN attribute LIKE 'product%' THEN 'product_id'
                ELSE 'order_id' END AS id_column,
           MAP {'category_id': if(category_id <> '', n_category_id, NULL),
                'department_id': if(department_id <> '', n_department_id, NULL),
                'customer_id': if(customer_id <> '', n_customer_id, NULL),
                'product_id': if(product_id <> '', n_product_id, NULL),
                'order_id': if(order_id <> '', n_order_id, NULL)}[id_column] AS id,
           attribute,
           value
    FROM feed_rows UNPIVOT (value FOR attribute IN (
        category_name, department_name, customer_segment, customer_city, customer_state,
        customer_country, market, product_category_id, product_name, product_price,
        order_customer_id, order_date, order_status, order_region, profit_per_order,
        shipping_mode, days_actual, delivery_status, late_delivery_risk))
)
SELECT id_column, id, attribute, count(DISTINCT value) AS value_count,
       min(value) AS smallest, max(value) AS largest
FROM facts
WHERE id IS NOT NULL AND value <> ''
GROUP BY ALL
HAVING value_count > 1
