-- The stored departments with the feed's latest versions applied.
-- uses: usable_departments
WITH incoming AS (
    SELECT id, min(COLUMNS(* EXCLUDE (id, received_at)))
    FROM (FROM usable_departments QUALIFY received_at = max(received_at) OVER (PARTITION BY id))
    GROUP BY id
),
changed AS (FROM incoming EXCEPT FROM departments)
SELECT *, if(id IN (SELECT id FROM departments), 'updated', 'inserted') AS action FROM changed
UNION ALL
SELECT *, 'unchanged' FROM departments ANTI JOIN changed USING (id)
