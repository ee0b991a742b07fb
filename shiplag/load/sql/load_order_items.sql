-- The smallest whole line of each item id among those with a loaded order.
-- uses: usable_items, load_orders
SELECT DISTINCT ON (id) * EXCLUDE (received_at)
FROM usable_items SEMI JOIN load_orders ON load_orders.id = order_id
ORDER BY COLUMNS(* EXCLUDE (received_at)) NULLS FIRST
