-- The exact customers, and those served late, per month, year and overall.
-- uses: shipped_orders
SELECT period,
       count(*) AS order_count,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (delivery_status = 'Late delivery') AS late_customers
FROM (SELECT *, unnest([order_month, order_month[:4], 'all']) AS period FROM shipped_orders)
WHERE order_month IS NOT NULL
GROUP BY period
