-- Total days taken and scheduled per mode, and their ratio.
-- uses: customer_orders
SELECT shipping_mode,
       sum(days_actual) AS total_days_actual,
       sum(days_scheduled) AS total_days_scheduled,
       round(total_days_actual / nullif(total_days_scheduled, 0) * 10000) / 10000
           AS actual_vs_scheduled_ratio
FROM customer_orders
GROUP BY shipping_mode
