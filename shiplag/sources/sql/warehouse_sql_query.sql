-- Orders, late orders and revenue per department, category and customer segment.
-- uses: order_lines
SELECT department_name, category_name, segment,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (delivery_status = 'Late delivery') AS late_order_count,
       sum(revenue) AS revenue
FROM order_lines
JOIN customers ON customers.id = customer_id
JOIN categories ON categories.id = category_id
JOIN departments ON departments.id = department_id
GROUP BY ALL
