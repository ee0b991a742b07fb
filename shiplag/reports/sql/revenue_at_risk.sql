-- All revenue, the flagged part and its percentage.
-- uses: order_lines
SELECT sum(revenue) AS total_revenue,
       sum(flagged_revenue) AS revenue_at_risk,
       round_even(revenue_at_risk / nullif(total_revenue, 0) * 100 * 100, 0) / 100 AS pct_at_risk
FROM order_lines
