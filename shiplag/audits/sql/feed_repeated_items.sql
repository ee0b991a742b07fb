-- The item ids on several feed rows.
-- uses: feed_rows
SELECT n_item_id AS item_id,
       count(*) AS row_count,
       count(DISTINCT row(*COLUMNS(* EXCLUDE (received_at)))) AS version_count,
       min(received_at) AS first_received,
       max(received_at) AS last_received
FROM feed_rows
WHERE feed_rows.item_id <> ''
GROUP BY n_item_id
HAVING row_count > 1
