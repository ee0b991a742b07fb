-- The lines of each kind per export file.
-- uses: split_lines
SELECT file_name,
       count(*) AS line_count,
       count(*) FILTER (kind = 'empty') AS empty_lines,
       count(*) FILTER (kind = 'broken') AS broken_lines,
       count(*) FILTER (kind = 'header') AS header_lines,
       count(*) FILTER (kind = 'short') AS short_lines,
       count(*) FILTER (kind = 'long') AS long_lines,
       count(*) FILTER (kind = 'sound') AS sound_lines
FROM split_lines
GROUP BY file_name
