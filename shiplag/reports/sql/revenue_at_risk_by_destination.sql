-- Revenue at risk with subtotals by market, region and country.
-- uses: order_lines
SELECT (3 - bit_count(grouping(market, order_region, order_country)))::BIGINT AS depth,
       market, order_region, order_country,
       count(DISTINCT order_id) AS order_count,
       sum(revenue) AS total_revenue,
       sum(flagged_revenue) AS revenue_at_risk,
       revenue_at_risk / nullif(total_revenue, 0) AS share_at_risk
FROM order_lines
GROUP BY ROLLUP (market, order_region, order_country)
HAVING order_count > 0
