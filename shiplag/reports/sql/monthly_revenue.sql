-- Revenue and revenue times the flag per month, numbered from 0.
-- uses: order_lines
SELECT order_month,
       sum(revenue) AS total_revenue,
       sum(revenue * late_delivery_risk) AS revenue_at_risk,
       row_number() OVER (ORDER BY order_month) - 1 AS month_index
FROM order_lines
WHERE order_month IS NOT NULL
GROUP BY order_month
