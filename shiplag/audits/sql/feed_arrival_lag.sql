-- The days from order to the first arrival of new items, and the resent rows, per order month.
-- uses: typed_feed
WITH firsts AS (
    SELECT order_month, received_at::DATE - order_time::DATE AS days,
           n_item_id NOT IN (SELECT id FROM order_items) AS is_new,
           count(*) OVER (PARTITION BY n_item_id) AS row_count
    FROM typed_feed
    WHERE order_month IS NOT NULL AND item_id <> ''
    QUALIFY row_number() OVER (PARTITION BY n_item_id ORDER BY received_at, order_time DESC) = 1
),
lags AS (
    SELECT order_month, count(*) FILTER (is_new) AS new_items, sum(row_count) AS row_count,
           list_sort(list(days) FILTER (is_new)) AS days
    FROM firsts
    GROUP BY order_month
)
SELECT order_month, new_items, (row_count - new_items)::BIGINT AS resent_rows,
       days[(new_items + 1) // 2] AS median_days,
       days[(99 * new_items + 99) // 100] AS p99_days,
       days[-1] AS max_days
FROM lags
