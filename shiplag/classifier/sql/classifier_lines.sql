-- The classifier's inputs and flag for every line, with its order, month and revenue.
-- uses: order_lines
SELECT item_id, shipping_mode, days_scheduled, customers.market AS region, category_name,
       late_delivery_risk, order_id, order_month, revenue
FROM order_lines
JOIN customers ON customers.id = customer_id
JOIN categories ON categories.id = category_id
