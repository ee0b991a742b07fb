-- The feed rows that name a category.
-- uses: feed_rows
SELECT n_category_id AS id, category_name, received_at
FROM feed_rows
WHERE category_id <> '' AND category_name <> ''
