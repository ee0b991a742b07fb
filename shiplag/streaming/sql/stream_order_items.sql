-- The smallest of each item's most recently received lines.
-- uses: usable_items
SELECT DISTINCT ON (id) *
FROM (
    SELECT id, order_id, product_id, quantity, order_item_total, item_profit, received_at
    FROM usable_items
)
ORDER BY id, received_at DESC, COLUMNS(*) NULLS FIRST
