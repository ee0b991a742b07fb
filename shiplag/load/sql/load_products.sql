-- Each product's smallest values.
-- uses: usable_products
SELECT id, min(COLUMNS(* EXCLUDE (id, received_at))) FROM usable_products GROUP BY id
