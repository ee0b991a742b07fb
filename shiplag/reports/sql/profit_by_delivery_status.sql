-- Profits and losses per segment and delivery status.
-- uses: customer_orders
SELECT segment, delivery_status,
       count(*) AS order_count,
       count(profit_per_order) AS orders_with_profit,
       count(*) FILTER (profit_per_order < 0) AS loss_orders,
       coalesce(round(sum(profit_per_order) * 100) / 100, 0) AS total_profit,
       coalesce(round(sum(profit_per_order) FILTER (profit_per_order < 0) * 100) / 100, 0)
           AS total_loss
FROM customer_orders
GROUP BY ALL
