-- The late percentage of the main modes, by each order's most recently received rows.
-- uses: feed_rows
WITH latest AS (
    FROM feed_rows
    WHERE order_id <> '' AND shipping_mode <> '' AND delivery_status <> ''
    QUALIFY received_at = max(received_at) OVER (PARTITION BY n_order_id)
),
current AS (
    SELECT min(shipping_mode) AS shipping_mode, min(delivery_status) AS status
    FROM latest
    GROUP BY n_order_id
)
SELECT shipping_mode,
       count(*) AS total_orders,
       count(*) FILTER (status = 'Late delivery') AS late_orders,
       100 * late_orders / total_orders AS late_rate
FROM current
WHERE shipping_mode IN ('First Class', 'Same Day', 'Second Class', 'Standard Class')
GROUP BY shipping_mode
