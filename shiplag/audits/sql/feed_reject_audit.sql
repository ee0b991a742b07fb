-- The feed rows per table and outcome.
-- uses: typed_feed, load_customers, load_orders, table_names
WITH tested AS (
    SELECT is_header, unnest([
        {table_name: 'categories', needs: [category_id, category_name], fits: true, linked: true},
        ('departments', [department_id, department_name], true, true),
        ('customers', [customer_id, customer_segment, customer_city, customer_state,
                       customer_country, market], true, true),
        ('products', [product_id, product_category_id, department_id, product_name, product_price],
         n_product_price >= 0, true),
        ('order_headers', [order_id, order_customer_id, order_date, order_status],
         true, has_customer),
        ('order_items', [item_id, order_id, item_product_id, quantity], n_quantity > 0, has_order),
        ('shipping', [order_id, shipping_mode, days_scheduled, days_actual, delivery_status,
                      late_delivery_risk], true, has_order)
    ], max_depth := 2)
    FROM (
        SELECT *,
               n_order_customer_id IN (SELECT id FROM load_customers) AS has_customer,
               n_order_id IN (SELECT id FROM load_orders) AS has_order
        FROM typed_feed
    )
),
classified AS (
    SELECT table_name,
           CASE WHEN is_header THEN 'header'
                WHEN len([field FOR field IN needs IF field <> '']) < len(needs) THEN 'blank_field'
                WHEN NOT fits THEN 'out_of_range'
                WHEN NOT linked THEN 'no_parent'
                ELSE 'usable' END AS outcome
    FROM tested
),
grid AS (
    SELECT table_name,
           unnest(['header', 'blank_field', 'out_of_range', 'no_parent', 'usable']) AS outcome
    FROM table_names
)
SELECT table_name, outcome, count(classified.outcome) AS row_count
FROM grid LEFT JOIN classified USING (table_name, outcome)
GROUP BY ALL
