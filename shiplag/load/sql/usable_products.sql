-- The feed rows that describe a product with an allowed price.
-- uses: feed_rows
SELECT n_product_id AS id, n_product_category_id AS category_id, n_department_id AS department_id,
       product_name, n_product_price AS product_price, received_at
FROM feed_rows
WHERE COLUMNS('^(product_(id|category_id|name|price)|department_id)$') <> ''
  AND n_product_price >= 0
