-- The stored and the resent item ids of each order that is in both.
-- uses: feed_rows
WITH resent AS (
    SELECT n_order_id AS order_id, list(DISTINCT n_item_id) AS sent
    FROM feed_rows
    WHERE feed_rows.order_id <> '' AND item_id <> ''
      AND n_order_id IN (SELECT id FROM order_headers)
    GROUP BY n_order_id
),
paired AS (
    SELECT order_id, sent, coalesce(ids, []) AS kept
    FROM resent LEFT JOIN (SELECT order_id, list(id) AS ids FROM order_items GROUP BY ALL)
    USING (order_id)
)
SELECT order_id, len(kept) AS stored_items, len(sent) AS feed_items,
       len(kept) - len(list_intersect(kept, sent)) AS only_stored,
       len(sent) - len(list_intersect(kept, sent)) AS only_feed
FROM paired
