-- Minutes from order to shipment per mode and region.
-- uses: shipped_orders
WITH leads AS (SELECT *, date_diff('minute', order_time, ship_time) AS lead FROM shipped_orders),
grouped AS (
    SELECT shipping_mode, order_region,
           count(*) AS shipments,
           count(*) FILTER (lead IS NULL) AS undated,
           count(*) FILTER (lead < 0) AS shipped_before_order,
           list(lead ORDER BY lead) FILTER (lead >= 0) AS sorted
    FROM leads
    GROUP BY ALL
)
SELECT * EXCLUDE (sorted),
       list_avg(sorted) AS mean_minutes,
       sorted[(len(sorted) + 1) // 2] AS median_minutes,
       sorted[(95 * len(sorted) + 99) // 100] AS p95_minutes
FROM grouped
