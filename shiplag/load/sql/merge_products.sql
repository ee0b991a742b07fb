-- The stored products with the feed's latest versions applied, and their previous prices.
-- uses: usable_products
WITH incoming AS (
    SELECT id, min(COLUMNS(* EXCLUDE (id, received_at)))
    FROM (FROM usable_products QUALIFY received_at = max(received_at) OVER (PARTITION BY id))
    GROUP BY id
),
changed AS (FROM incoming EXCEPT FROM products)
SELECT changed.*, products.product_price AS previous_price,
       if(products.id IS NULL, 'inserted', 'updated') AS action
FROM changed LEFT JOIN products ON products.id = changed.id
UNION ALL
SELECT *, product_price, 'unchanged' FROM products ANTI JOIN changed USING (id)
