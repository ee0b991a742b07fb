-- Orders and the sum and mean of their flags per month.
-- uses: shipped_orders
SELECT order_month AS year_month,
       sum(late_delivery_risk)::BIGINT AS late_orders,
       count(*) AS total_orders,
       round(late_orders / total_orders * 100) / 100 AS late_risk
FROM shipped_orders
GROUP BY order_month
