-- Every text field of the feed's data rows.
FROM (
    SELECT * EXCLUDE (received_at)
    FROM order_feed
    WHERE (payment_type = 'Type' AND order_id = 'Order Id') IS NOT TRUE
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
