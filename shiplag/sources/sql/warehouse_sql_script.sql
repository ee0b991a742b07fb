-- Each mode's largest ratio of days taken to days scheduled, and the orders that reach it.
-- uses: customer_orders
WITH ratios AS (
    SELECT shipping_mode, days_actual / nullif(days_scheduled, 0) AS ratio,
           ratio = max(ratio) OVER (PARTITION BY shipping_mode) AS is_largest
    FROM customer_orders
)
SELECT shipping_mode, count(*) AS order_count, count(*) - count(ratio) AS unrated_orders,
       max(ratio) AS max_ratio, count(*) FILTER (is_largest) AS orders_at_max
FROM ratios
GROUP BY shipping_mode
