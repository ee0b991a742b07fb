-- The orders, items and shipments that the purge leaves.
-- uses: orders_to_purge
FROM (
    SELECT 'order_headers' AS table_name, id, id AS order_id FROM order_headers
    UNION ALL SELECT 'order_items', id, order_id FROM order_items
    UNION ALL SELECT 'shipping', id, order_id FROM shipping
) ANTI JOIN orders_to_purge USING (order_id)
