-- The stored items, and the first received line of each new id with a known order.
-- uses: usable_items, merge_orders
WITH added AS (
    SELECT DISTINCT ON (id) * EXCLUDE (received_at)
    FROM usable_items
    WHERE order_id IN (SELECT id FROM merge_orders) AND id NOT IN (SELECT id FROM order_items)
    ORDER BY id, received_at, COLUMNS(*) NULLS FIRST
)
SELECT *, 'inserted' AS action FROM added
UNION ALL
SELECT *, 'unchanged' FROM order_items
