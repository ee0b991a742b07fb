-- The feed rows that describe a shipment, whether or not its order is known.
-- uses: feed_rows
SELECT n_order_id AS order_id, shipping_mode, ship_date, n_days_scheduled AS days_scheduled,
       n_days_actual AS days_actual, delivery_status, n_late_delivery_risk AS late_delivery_risk,
       received_at
FROM feed_rows
WHERE COLUMNS('^(order_id|shipping_mode|days_.*|delivery_status|late_delivery_risk)$') <> ''
