-- Each category's smallest name and its number of names.
-- uses: usable_categories
SELECT id, min(category_name) AS category_name, count(DISTINCT category_name) AS name_count
FROM usable_categories
GROUP BY id
