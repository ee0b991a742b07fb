-- The ten lines with the largest quantities against their schedule.
-- uses: customer_orders
SELECT row_number() OVER (ORDER BY quantity DESC, late_delivery_risk, id) AS place,
       id AS item_id, quantity, days_scheduled, days_actual,
       days_actual / nullif(days_scheduled, 0) * 100 AS late_risk_rate
FROM order_items JOIN customer_orders USING (order_id)
QUALIFY place <= 10
