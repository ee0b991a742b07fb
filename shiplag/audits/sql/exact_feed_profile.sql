-- Gaps, greatest length and the exact cardinality of each feed column.
-- uses: feed_values
SELECT column_name,
       count(*) FILTER (value IS NULL) AS null_values,
       count(*) FILTER (value = '') AS empty_values,
       count(*) FILTER (value <> '') AS filled_values,
       coalesce(max(length(value)), 0) AS max_length,
       count(DISTINCT nullif(value, '')) AS distinct_values
FROM feed_values
GROUP BY column_name
