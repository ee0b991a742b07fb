-- Every distinct pair of category id and name in the feed.
-- uses: usable_categories
SELECT DISTINCT id, category_name FROM usable_categories
