-- Every labelled line's schedule and indicators.
-- uses: labelled_lines
WITH levels AS (
    SELECT list_sort(list(DISTINCT shipping_mode))[2:] AS modes,
           list_sort(list(DISTINCT region))[2:] AS regions,
           list_sort(list(DISTINCT category_name))[2:] AS names
    FROM labelled_lines
)
SELECT item_id, actual,
       [days_scheduled]
           || [(level = shipping_mode)::DOUBLE FOR level IN known.modes]
           || [(level = region)::DOUBLE FOR level IN known.regions]
           || [(level = category_name)::DOUBLE FOR level IN known.names] AS features
FROM (SELECT *, (SELECT levels FROM levels) AS known FROM labelled_lines)
