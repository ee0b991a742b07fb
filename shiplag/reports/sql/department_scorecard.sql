-- Every department's lines, orders and amounts.
-- uses: order_lines
SELECT departments.id AS department_id, department_name,
       count(item_id) AS line_count,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (is_flagged) AS late_order_count,
       coalesce(round(sum(revenue) * 100) / 100, 0) AS revenue,
       coalesce(round(sum(flagged_revenue) * 100) / 100, 0) AS revenue_at_risk,
       coalesce(round(sum(order_item_total) * 100) / 100, 0) AS billed,
       coalesce(round(sum(item_profit) * 100) / 100, 0) AS profit
FROM departments LEFT JOIN order_lines ON order_lines.department_id = departments.id
GROUP BY departments.id, department_name
