-- Every line's revenue and its revenue times the flag.
-- uses: order_lines
SELECT item_id, order_time, order_month, revenue AS order_revenue, late_delivery_risk,
       revenue * late_delivery_risk AS at_risk_revenue
FROM order_lines
