-- The items with a known order, shipment and product, and their revenue.
-- uses: shipped_orders
SELECT item.id AS item_id, item.* EXCLUDE (id, order_id), products.* EXCLUDE (id), shipped_orders.*,
       product_price * quantity AS revenue,
       if(is_flagged, revenue, 0) AS flagged_revenue
FROM order_items AS item
JOIN products ON products.id = item.product_id
JOIN shipped_orders ON shipped_orders.order_id = item.order_id
