-- The runs of equal profiles of every customer.
-- uses: usable_customers
WITH profiles AS (
    SELECT id, NULL::TIMESTAMP AS received_at, segment, city, state, country FROM customers
    UNION ALL
    SELECT id, received_at, min(segment), min(city), min(state), min(country)
    FROM usable_customers
    GROUP BY id, received_at
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at NULLS FIRST) AS step,
           step - row_number() OVER (
               PARTITION BY id, segment, city, state, country ORDER BY received_at NULLS FIRST
           ) AS island
    FROM profiles
),
runs AS (
    SELECT id, segment, city, state, country, first(received_at ORDER BY step) AS valid_from
    FROM islands
    GROUP BY id, segment, city, state, country, island
)
SELECT id AS customer_id, row_number() OVER in_time AS version, segment, city, state, country,
       valid_from, lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM runs
WINDOW in_time AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
