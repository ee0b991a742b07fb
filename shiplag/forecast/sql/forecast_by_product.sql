-- Each product's line through all months, with missing months as 0, summed over twelve more.
-- uses: order_lines, monthly_revenue
WITH sales AS (
    SELECT product_id, order_month, sum(revenue) AS revenue, sum(flagged_revenue) AS flagged
    FROM order_lines
    WHERE order_month IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT product_id, unnest((SELECT list(order_month) FROM monthly_revenue)) AS order_month
    FROM (SELECT DISTINCT product_id FROM sales)
),
fits AS (
    SELECT product_id,
           count(*) AS months,
           count(revenue) AS months_sold,
           if(months = 1, 0, regr_slope(coalesce(revenue, 0), month_index)) AS slope,
           sum(revenue) / months - slope * avg(month_index) AS intercept,
           sum(flagged) / nullif(sum(revenue), 0) AS late_rate
    FROM grid
    JOIN monthly_revenue USING (order_month)
    LEFT JOIN sales USING (product_id, order_month)
    GROUP BY product_id
)
SELECT product_id, months_sold,
       list_sum([intercept + slope * i FOR i IN range(months, months + 12)]) AS projected_revenue,
       late_rate,
       projected_revenue * late_rate AS projected_at_risk
FROM fits
