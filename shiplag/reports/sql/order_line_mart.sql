-- Every item of a known order with what is known about it.
-- uses: dated_orders, dated_shipments
SELECT order_items.id AS item_id, order_id, product_id, quantity, customer_id, order_region,
       order_time, order_month, segment, category_name, department_name, shipping_mode,
       late_delivery_risk, ship_time, delay_days, product_price * quantity AS revenue
FROM order_items
JOIN dated_orders USING (order_id)
LEFT JOIN dated_shipments USING (order_id)
LEFT JOIN customers ON customers.id = customer_id
LEFT JOIN products ON products.id = product_id
LEFT JOIN categories ON categories.id = category_id
LEFT JOIN departments ON departments.id = department_id
