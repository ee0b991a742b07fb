-- The flagged share of each calendar month against the overall share.
-- uses: shipped_orders
SELECT month(order_time) AS month_of_year,
       count(DISTINCT year(order_time)) AS year_count,
       count(*) AS total_orders,
       count(*) FILTER (is_flagged) AS late_orders,
       late_orders / total_orders AS late_share,
       late_share / nullif(sum(late_orders) OVER () / sum(total_orders) OVER (), 0)
           AS seasonal_index
FROM shipped_orders
WHERE order_time IS NOT NULL
GROUP BY month_of_year
