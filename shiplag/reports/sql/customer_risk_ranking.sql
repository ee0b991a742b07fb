-- All customers by revenue at risk, with the running share of it.
-- uses: order_lines
WITH totals AS (
    SELECT customer_id, segment,
           count(DISTINCT order_id) AS order_count,
           count(DISTINCT order_id) FILTER (is_flagged) AS late_order_count,
           round(sum(revenue) * 100) / 100 AS total_revenue,
           round(sum(flagged_revenue) * 100) / 100 AS revenue_at_risk
    FROM order_lines JOIN customers ON customers.id = customer_id
    GROUP BY ALL
)
SELECT *,
       row_number() OVER ranking AS place,
       sum(revenue_at_risk) OVER ranking / nullif(sum(revenue_at_risk) OVER (), 0)
           AS cumulative_share
FROM totals
WINDOW ranking AS (ORDER BY revenue_at_risk DESC, customer_id)
