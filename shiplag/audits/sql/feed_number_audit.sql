-- How the values of each numeric column are read.
-- uses: feed_values
WITH kinds AS (
    SELECT unnest(['category_id', 'customer_id', 'department_id', 'order_customer_id', 'order_id',
                   'item_product_id', 'item_id', 'quantity', 'product_id', 'product_category_id',
                   'late_delivery_risk']) AS column_name,
           true AS is_integer
    UNION ALL
    SELECT unnest(['days_actual', 'days_scheduled', 'item_profit', 'discount', 'discount_rate',
                   'item_price', 'profit_ratio', 'sales', 'order_item_total', 'profit_per_order',
                   'product_price']),
           false
),
remainders AS (
    SELECT column_name, coalesce(value, '') AS text,
           if(is_integer,
              regexp_replace(text, '^[ \t-\r]*[+-]?\d+', ''),
              regexp_replace(text, '^[ \t-\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', '')) AS rest
    FROM feed_values JOIN kinds USING (column_name)
)
SELECT column_name,
       count(*) FILTER (text = '') AS blank_values,
       count(*) FILTER (text <> '' AND rest = text) AS zeroed_values,
       count(*) FILTER (rest <> text AND NOT regexp_full_match(rest, '[ \t-\r]*')) AS cut_values,
       count(*) FILTER (rest <> text AND regexp_full_match(rest, '[ \t-\r]*')) AS whole_values
FROM kinds LEFT JOIN remainders USING (column_name)
GROUP BY column_name
