-- The feed's distinct items per distinct order in each month, against the middle pair.
-- uses: typed_feed
WITH months AS (
    SELECT order_month AS year_month,
           count(DISTINCT n_item_id) AS item_count,
           count(DISTINCT n_order_id) AS order_count,
           item_count / order_count AS items_per_order
    FROM typed_feed
    WHERE order_month IS NOT NULL AND order_id <> '' AND item_id <> ''
    GROUP BY order_month
),
sorted AS (
    SELECT list_sort(list(items_per_order)) AS ratios, greatest(len(ratios) // 2, 1) AS first
    FROM months
)
SELECT *,
       items_per_order < (SELECT list_avg(ratios[first:first + 1]) FROM sorted) * 0.6::DOUBLE
           AS is_incomplete
FROM months
