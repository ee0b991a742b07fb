-- The placed, shipped, open and overdue orders of every mode and day, found day by day.
-- uses: shipped_orders
WITH totals AS (
    SELECT order_id, sum(product_price * quantity) AS revenue
    FROM order_items JOIN products ON products.id = product_id
    GROUP BY order_id
),
waits AS (
    SELECT shipping_mode, order_time::DATE AS placed_on, ship_time::DATE AS shipped_on,
           days_scheduled, revenue
    FROM shipped_orders LEFT JOIN totals USING (order_id)
    WHERE order_time <= ship_time AND delivery_status <> 'Called off'
),
calendar AS (
    SELECT shipping_mode,
           unnest(generate_series(min(placed_on), max(shipped_on), INTERVAL 1 DAY))::DATE AS today
    FROM waits
    GROUP BY shipping_mode
),
states AS (
    SELECT calendar.*, placed_on, shipped_on, revenue,
           today < shipped_on AND today - placed_on >= days_scheduled AS is_overdue
    FROM calendar
    LEFT JOIN waits
      ON waits.shipping_mode = calendar.shipping_mode AND today BETWEEN placed_on AND shipped_on
)
SELECT shipping_mode, today::VARCHAR AS day,
       count(*) FILTER (placed_on = today) AS placed,
       count(*) FILTER (shipped_on = today) AS shipped,
       count(*) FILTER (shipped_on > today) AS open_orders,
       count(*) FILTER (is_overdue) AS overdue_orders,
       coalesce(sum(revenue) FILTER (is_overdue), 0) AS overdue_revenue
FROM states
GROUP BY shipping_mode, today
