-- The monthly figures with the feed merged in.
-- uses: products = merge_products, order_items = append_new_order_items
-- uses: shipping = merge_shipping, order_headers = merge_orders, monthly_lines
FROM monthly_lines
