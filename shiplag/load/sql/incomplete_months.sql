-- Each month's items per order against the middle pair of all months.
-- uses: month_sizes
WITH sorted AS (
    SELECT list_sort(list(items_per_order)) AS ratios, greatest(len(ratios) // 2, 1) AS first
    FROM month_sizes
),
compared AS (
    SELECT *, (SELECT list_avg(ratios[first:first + 1]) FROM sorted) AS middle FROM month_sizes
)
SELECT * EXCLUDE (order_count),
       items_per_order < middle * 0.6::DOUBLE AS is_incomplete,
       if(is_incomplete, order_count, 0) AS orders_to_purge
FROM compared
