-- Monthly revenue of each item's most recently received line, at stored prices.
-- uses: typed_feed
WITH current AS (
    SELECT DISTINCT ON (n_item_id) order_month, n_item_product_id, n_quantity, n_late_delivery_risk
    FROM typed_feed
    WHERE order_month IS NOT NULL AND n_quantity > 0
      AND item_id <> '' AND item_product_id <> '' AND late_delivery_risk <> ''
    ORDER BY n_item_id, received_at DESC, order_month, n_item_product_id, n_quantity,
             n_late_delivery_risk
)
SELECT order_month,
       count(*) AS line_count,
       count(*) FILTER (products.id IS NULL) AS unpriced_lines,
       coalesce(sum(product_price * n_quantity), 0) AS total_revenue,
       coalesce(sum(product_price * n_quantity * n_late_delivery_risk), 0) AS revenue_at_risk
FROM current LEFT JOIN products ON products.id = n_item_product_id
GROUP BY order_month
