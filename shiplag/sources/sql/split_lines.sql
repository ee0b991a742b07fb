-- Each export line with its fields and its kind.
WITH tokens AS (
    SELECT *,
           regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^,"][^,]*|))+') AS is_readable,
           regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS tokens
    FROM export_lines
)
SELECT file_name,
       [if(token LIKE '"%', replace(token[2:-2], '""', '"'), token) FOR token IN tokens] AS field,
       CASE WHEN line_text = '' THEN 'empty'
            WHEN NOT is_readable THEN 'broken'
            WHEN field[1] = 'Type' AND field[30] = 'Order Id' THEN 'header'
            WHEN len(tokens) < 53 THEN 'short'
            WHEN len(tokens) > 53 THEN 'long'
            ELSE 'sound' END AS kind
FROM tokens
