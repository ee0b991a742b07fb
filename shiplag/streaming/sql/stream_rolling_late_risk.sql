-- Distinct orders and flagged orders per mode in four-week windows that start on Mondays.
-- uses: typed_feed
SELECT strftime(date_trunc('week', order_time) - to_weeks(weeks_back), '%Y-%m-%d') AS window_start,
       shipping_mode,
       count(DISTINCT n_order_id) AS total_orders,
       count(DISTINCT n_order_id) FILTER (n_late_delivery_risk = 1) AS late_orders,
       late_orders / total_orders AS late_share
FROM (SELECT *, unnest([0, 1, 2, 3]) AS weeks_back FROM typed_feed)
WHERE order_time IS NOT NULL AND order_id <> '' AND shipping_mode <> '' AND late_delivery_risk <> ''
GROUP BY window_start, shipping_mode
