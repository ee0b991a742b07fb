-- Each market's fifteen products with the longest mean delay.
-- uses: order_lines
WITH delays AS (
    SELECT market, product_id, product_name, avg(delay_days) AS avg_delay,
           count(DISTINCT order_id) AS number_of_orders
    FROM order_lines
    GROUP BY ALL
)
SELECT market,
       row_number() OVER (PARTITION BY market ORDER BY avg_delay DESC, product_id) AS place,
       * EXCLUDE (market)
FROM delays
WHERE number_of_orders >= 10 AND avg_delay IS NOT NULL
QUALIFY place <= 15
