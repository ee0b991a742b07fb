-- The first of the repeated purges whose threshold each month falls below.
-- uses: month_sizes
WITH RECURSIVE purges (number, ratios, threshold) AS (
    SELECT 0, list_sort(list(items_per_order)), 0::DOUBLE FROM month_sizes
    UNION ALL
    SELECT number + 1, remaining, list_avg(remaining[first:first + 1]) * 0.6::DOUBLE
    FROM (
        SELECT *, [ratio FOR ratio IN ratios IF ratio >= threshold] AS remaining,
               greatest(len(remaining) // 2, 1) AS first
        FROM purges
    )
    WHERE number = 0 OR len(remaining) < len(ratios)
)
SELECT year_month,
       items_per_order,
       min(number)::BIGINT AS removed_in_round,
       coalesce(arg_min(threshold, number), (SELECT arg_max(threshold, number) FROM purges))
           AS threshold,
       order_count
FROM month_sizes LEFT JOIN purges ON items_per_order < threshold
GROUP BY year_month, items_per_order, order_count
