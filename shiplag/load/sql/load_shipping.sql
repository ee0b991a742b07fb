-- Each loaded order's smallest shipment values, numbered by order id.
-- uses: usable_shipments, load_orders
SELECT row_number() OVER (ORDER BY order_id) AS id,
       order_id,
       min(COLUMNS(* EXCLUDE (order_id, received_at)))
FROM usable_shipments SEMI JOIN load_orders ON load_orders.id = order_id
GROUP BY order_id
