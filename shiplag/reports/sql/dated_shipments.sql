-- The shipments with their time and delay.
SELECT * EXCLUDE (id),
       CASE WHEN regexp_full_match(ship_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
            THEN try_strptime(ship_date, '%m/%d/%Y %H:%M') END AS ship_time,
       days_actual - days_scheduled AS delay_days,
       late_delivery_risk = 1 AS is_flagged
FROM shipping
