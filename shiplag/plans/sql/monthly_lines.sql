-- Lines, revenue and revenue times the flag per month.
-- uses: dated_orders
SELECT order_month, count(*) AS lines, sum(product_price * quantity) AS revenue,
       sum(product_price * quantity * late_delivery_risk) AS at_risk
FROM order_items
JOIN dated_orders USING (order_id)
JOIN shipping USING (order_id)
JOIN products ON products.id = product_id
WHERE order_month IS NOT NULL
GROUP BY order_month
