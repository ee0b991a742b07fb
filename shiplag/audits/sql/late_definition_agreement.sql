-- Shipments per mode and combination of the three meanings of late.
SELECT shipping_mode,
       late_delivery_risk = 1 AS by_flag,
       delivery_status = 'Late delivery' AS by_status,
       days_actual > days_scheduled AS by_days,
       count(*) AS shipments,
       shipments / sum(shipments) OVER (PARTITION BY shipping_mode) AS share_of_mode
FROM shipping
GROUP BY shipping_mode, by_flag, by_status, by_days
