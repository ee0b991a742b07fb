-- The feed rows that describe a customer in full.
-- uses: feed_rows
SELECT n_customer_id AS id, customer_segment AS segment, customer_city AS city,
       customer_state AS state, customer_country AS country, market, received_at
FROM feed_rows
WHERE COLUMNS('^(customer_(id|segment|city|state|country)|market)$') <> ''
