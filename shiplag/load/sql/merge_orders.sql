-- The stored orders with the feed's latest versions applied, for known customers.
-- uses: usable_orders, merge_customers
WITH known AS (FROM usable_orders WHERE customer_id IN (SELECT id FROM merge_customers)),
incoming AS (
    SELECT id, min(COLUMNS(* EXCLUDE (id, received_at)))
    FROM (FROM known QUALIFY received_at = max(received_at) OVER (PARTITION BY id))
    GROUP BY id
),
changed AS (FROM incoming EXCEPT FROM order_headers)
SELECT *, if(id IN (SELECT id FROM order_headers), 'updated', 'inserted') AS action FROM changed
UNION ALL
SELECT *, 'unchanged' FROM order_headers ANTI JOIN changed USING (id)
