-- The stored categories with the feed's latest versions applied.
-- uses: usable_categories
WITH incoming AS (
    SELECT id, min(COLUMNS(* EXCLUDE (id, received_at)))
    FROM (FROM usable_categories QUALIFY received_at = max(received_at) OVER (PARTITION BY id))
    GROUP BY id
),
changed AS (FROM incoming EXCEPT FROM categories)
SELECT *, if(id IN (SELECT id FROM categories), 'updated', 'inserted') AS action FROM changed
UNION ALL
SELECT *, 'unchanged' FROM categories ANTI JOIN changed USING (id)
