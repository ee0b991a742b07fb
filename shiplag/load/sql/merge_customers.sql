-- The stored customers with the feed's latest versions applied.
-- uses: usable_customers
WITH incoming AS (
    SELECT id, min(COLUMNS(* EXCLUDE (id, received_at)))
    FROM (FROM usable_customers QUALIFY received_at = max(received_at) OVER (PARTITION BY id))
    GROUP BY id
),
changed AS (FROM incoming EXCEPT FROM customers)
SELECT *, if(id IN (SELECT id FROM customers), 'updated', 'inserted') AS action FROM changed
UNION ALL
SELECT *, 'unchanged' FROM customers ANTI JOIN changed USING (id)
