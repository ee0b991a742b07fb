-- Each customer's smallest values.
-- uses: usable_customers
SELECT id, min(COLUMNS(* EXCLUDE (id, received_at))) FROM usable_customers GROUP BY id
