-- The mean over orders of days taken as a percentage of days scheduled.
-- uses: customer_orders
SELECT round(avg(days_actual / nullif(days_scheduled, 0)) * 100 * 100) / 100 AS avg_late_risk_rate
FROM customer_orders
