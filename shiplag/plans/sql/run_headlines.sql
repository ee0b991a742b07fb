-- The headline figures of a whole run on the feed, except the accuracy, which needs the model.
-- uses: categories = load_categories, customers = load_customers, products = load_products
-- uses: order_headers = load_orders, order_items = load_order_items, shipping = load_shipping
-- uses: kept = purge_incomplete_months, headlines = purged_headlines
FROM (
    SELECT count(*) FILTER (table_name = 'order_headers') AS orders_kept,
           count(*) FILTER (table_name = 'order_items') AS items_kept,
           count(*) FILTER (table_name = 'shipping') AS shipments_kept
    FROM kept
) POSITIONAL JOIN headlines
