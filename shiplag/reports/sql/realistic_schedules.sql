-- Per mode and region, the share within schedule and the whole days that nine in ten keep.
-- uses: shipped_orders
SELECT shipping_mode, order_region,
       count(*) AS shipments,
       avg(days_scheduled) AS mean_days_scheduled,
       count(*) FILTER (days_actual <= days_scheduled) / count(*) AS share_within_schedule,
       ceil(list_sort(list(days_actual))[(9 * count(*) + 9) // 10])::BIGINT AS days_to_promise
FROM shipped_orders
WHERE delay_days IS NOT NULL AND delivery_status NOT IN ('Called off', 'In transit')
GROUP BY ALL
