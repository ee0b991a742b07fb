-- The feed with each numeric field also as a number, named n_<column>, and the order's time.
WITH prefixes AS (
    SELECT *,
           regexp_extract(COLUMNS('^(.*_id|quantity|late_delivery_risk)$'),
                          '^[ \t-\r]*([+-]?[0-9]+)', 1) AS "int_\1",
           regexp_extract(COLUMNS('^(days_.*|.*_price|discount.*|sales|.*profit.*|.*_total)$'),
                          '^[ \t-\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1)
               AS "real_\1"
    FROM order_feed
)
SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^(int|real)_')),
       coalesce(try_cast(COLUMNS('^int_(.*)') AS BIGINT),
                CASE WHEN COLUMNS('^int_(.*)') = '' THEN 0
                     WHEN COLUMNS('^int_(.*)') LIKE '-%' THEN -9223372036854775808
                     WHEN COLUMNS('^int_(.*)') IS NOT NULL THEN 9223372036854775807
                END)::BIGINT AS "n_\1",
       if(COLUMNS('^real_(.*)') = '', '0', COLUMNS('^real_(.*)'))::DOUBLE AS "n_\1",
       coalesce(payment_type = 'Type' AND order_id = 'Order Id', false) AS is_header,
       CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
            THEN try_strptime(order_date, '%m/%d/%Y %H:%M') END AS order_time,
       strftime(order_time, '%Y-%m') AS order_month
FROM prefixes
