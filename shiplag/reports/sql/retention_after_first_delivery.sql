-- The customers with a later order, by segment and by how their first order was delivered.
-- uses: dated_orders
WITH first_orders AS (
    SELECT segment,
           CASE WHEN delivery_status = 'Late delivery' THEN 'late'
                WHEN delivery_status IN ('Early delivery', 'On time') THEN 'punctual'
                ELSE 'other' END AS first_delivery,
           max(order_time) OVER (PARTITION BY customer_id) > order_time AS returned
    FROM dated_orders
    JOIN customers ON customers.id = customer_id
    LEFT JOIN shipping USING (order_id)
    WHERE order_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_time, order_id) = 1
)
SELECT segment, first_delivery,
       count(*) AS customers,
       count(*) FILTER (returned) AS returning_customers,
       100 * returning_customers / count(*) AS return_rate
FROM first_orders
GROUP BY segment, first_delivery
