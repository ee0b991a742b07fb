-- The feed rows that describe an order, whether or not its customer is known.
-- uses: feed_rows
SELECT n_order_id AS id, n_order_customer_id AS customer_id, order_date, order_status,
       order_region, order_country, market, n_profit_per_order AS profit_per_order, received_at
FROM feed_rows
WHERE COLUMNS('^order_(id|customer_id|date|status)$') <> ''
