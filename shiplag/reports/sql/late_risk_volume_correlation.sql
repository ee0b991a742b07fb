-- Per mode, the correlation of its monthly flagged share with all of the month's orders.
-- uses: shipped_orders
WITH points AS (
    SELECT shipping_mode,
           sum(count(*)) OVER (PARTITION BY order_month) AS volume,
           count(*) FILTER (is_flagged) / count(*) AS share
    FROM shipped_orders
    WHERE order_month IS NOT NULL
    GROUP BY shipping_mode, order_month
)
SELECT shipping_mode,
       count(*) AS month_count,
       avg(share) AS mean_late_share,
       CASE WHEN count(DISTINCT volume) > 1 AND count(DISTINCT share) > 1
            THEN corr(volume, share) END AS correlation
FROM points
GROUP BY shipping_mode
