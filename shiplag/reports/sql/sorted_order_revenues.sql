-- All order revenues in ascending order, per mode and flag.
-- uses: order_lines
SELECT shipping_mode, late_delivery_risk, list(revenue ORDER BY revenue) AS revenues
FROM (
    SELECT order_id, shipping_mode, late_delivery_risk, sum(revenue) AS revenue
    FROM order_lines
    GROUP BY ALL
)
GROUP BY ALL
