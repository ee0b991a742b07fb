-- The stored shipments with the feed's latest versions applied, and new ones numbered after them.
-- uses: usable_shipments, merge_orders
WITH known AS (FROM usable_shipments WHERE order_id IN (SELECT id FROM merge_orders)),
incoming AS (
    SELECT order_id, min(COLUMNS(* EXCLUDE (order_id, received_at)))
    FROM (FROM known QUALIFY received_at = max(received_at) OVER (PARTITION BY order_id))
    GROUP BY order_id
),
changed AS (FROM incoming EXCEPT SELECT * EXCLUDE (id) FROM shipping)
SELECT shipping.id, changed.*, 'updated' AS action
FROM changed JOIN shipping ON shipping.order_id = changed.order_id
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM shipping) + row_number() OVER (ORDER BY order_id),
       *, 'inserted'
FROM changed ANTI JOIN shipping USING (order_id)
UNION ALL
SELECT *, 'unchanged' FROM shipping ANTI JOIN changed USING (order_id)
