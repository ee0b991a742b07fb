-- Each order's smallest values among its lines with a loaded customer.
-- uses: usable_orders, load_customers
SELECT id, min(COLUMNS(* EXCLUDE (id, received_at)))
FROM usable_orders SEMI JOIN load_customers ON load_customers.id = customer_id
GROUP BY id
