-- Every usable feed line of a loaded order, repeats included.
-- uses: usable_items, load_orders
FROM usable_items SEMI JOIN load_orders ON load_orders.id = order_id
