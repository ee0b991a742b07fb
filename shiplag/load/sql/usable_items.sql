-- The feed rows that describe an order line, whether or not its order is known.
-- uses: feed_rows
SELECT n_item_id AS id, n_order_id AS order_id, n_item_product_id AS product_id,
       n_quantity AS quantity, n_item_price AS item_price, n_discount AS discount,
       n_discount_rate AS discount_rate, n_sales AS sales, n_item_profit AS item_profit,
       n_profit_ratio AS profit_ratio, n_order_item_total AS order_item_total, received_at
FROM feed_rows
WHERE COLUMNS('^(item_id|order_id|item_product_id|quantity)$') <> '' AND n_quantity > 0
