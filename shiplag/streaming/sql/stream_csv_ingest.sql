-- The records, broken lines and distinct orders of each export file.
-- uses: split_lines
WITH lines AS (
    SELECT file_name, kind = 'broken' AS is_broken, field[30] AS order_id,
           regexp_extract(order_id, '^[ \t-\r]*([+-]?[0-9]+)', 1) AS digits
    FROM split_lines
    WHERE kind NOT IN ('empty', 'header')
)
SELECT file_name,
       count(*) FILTER (NOT is_broken) AS staged_records,
       count(*) FILTER (is_broken) AS quarantined_lines,
       count(DISTINCT coalesce(try_cast(digits AS BIGINT),
                               CASE WHEN digits = '' THEN 0
                                    WHEN digits LIKE '-%' THEN -9223372036854775808
                                    ELSE 9223372036854775807 END))
           FILTER (NOT is_broken AND order_id <> '') AS order_count
FROM lines
GROUP BY file_name
