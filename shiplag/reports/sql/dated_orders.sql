-- The orders with their time and month.
SELECT * RENAME (id AS order_id),
       CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
            THEN try_strptime(order_date, '%m/%d/%Y %H:%M') END AS order_time,
       strftime(order_time, '%Y-%m') AS order_month
FROM order_headers
