-- The percentage of shipments with the late status in the four main modes.
SELECT shipping_mode,
       100 * count(*) FILTER (delivery_status = 'Late delivery') / count(*) AS late_rate
FROM shipping
WHERE shipping_mode IN ('First Class', 'Same Day', 'Second Class', 'Standard Class')
GROUP BY ALL
