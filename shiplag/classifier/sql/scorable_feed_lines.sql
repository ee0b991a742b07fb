-- The classifier's inputs for every feed row that has them.
-- uses: feed_rows
SELECT n_item_id AS item_id, shipping_mode, n_days_scheduled AS days_scheduled,
       coalesce(customers.market, feed.market) AS region, category_name,
       if(feed.order_id <> '', n_order_id, NULL) AS order_id, received_at
FROM feed_rows AS feed
LEFT JOIN customers ON customers.id = if(order_customer_id <> '', n_order_customer_id, NULL)
WHERE feed.item_id <> '' AND shipping_mode <> '' AND feed.days_scheduled <> ''
  AND feed.market <> '' AND category_name <> ''
