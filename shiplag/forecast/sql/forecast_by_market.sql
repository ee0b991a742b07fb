-- Each market's line through all months, with missing months as 0, at twelve further indexes.
-- uses: order_lines, monthly_revenue
WITH sales AS (
    SELECT market, order_month, sum(revenue) AS revenue, sum(flagged_revenue) AS flagged
    FROM order_lines
    WHERE order_month IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT market, unnest((SELECT list(order_month) FROM monthly_revenue)) AS order_month
    FROM (SELECT DISTINCT market FROM sales)
),
fits AS (
    SELECT grid.market,
           count(*) AS months,
           if(months = 1, 0, regr_slope(coalesce(revenue, 0), month_index)) AS slope,
           sum(revenue) / months - slope * avg(month_index) AS intercept,
           sum(flagged) / nullif(sum(revenue), 0) AS late_rate
    FROM grid
    JOIN monthly_revenue USING (order_month)
    LEFT JOIN sales
        ON sales.market IS NOT DISTINCT FROM grid.market AND sales.order_month = grid.order_month
    GROUP BY grid.market
)
SELECT market, month_index, intercept + slope * month_index AS future_revenue, late_rate,
       future_revenue * late_rate AS future_at_risk
FROM (SELECT *, unnest(range(months, months + 12)) AS month_index FROM fits)
