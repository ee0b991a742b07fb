-- The orders that the purge leaves.
-- uses: orders_to_purge
FROM order_headers ANTI JOIN orders_to_purge ON order_id = id
