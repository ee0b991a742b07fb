-- Orders, items and items per order of each month that has items.
-- uses: dated_orders
SELECT order_month AS year_month,
       count(DISTINCT dated_orders.order_id) AS order_count,
       count(item.id) AS item_count,
       count(DISTINCT item.order_id) AS orders_with_items,
       item_count / orders_with_items AS items_per_order
FROM dated_orders LEFT JOIN order_items AS item ON item.order_id = dated_orders.order_id
WHERE order_month IS NOT NULL
GROUP BY order_month
HAVING item_count > 0
