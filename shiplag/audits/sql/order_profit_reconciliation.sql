-- Each order's stored profit against the total of its lines.
WITH totals AS (
    SELECT header.id AS order_id, profit_per_order,
           count(item.id) AS item_count,
           count(item.id) - count(item_profit) AS items_without_profit,
           round(sum(item_profit) * 100) / 100 + 0 AS items_profit
    FROM order_headers AS header LEFT JOIN order_items AS item ON item.order_id = header.id
    GROUP BY header.id, profit_per_order
)
SELECT *,
       CASE WHEN profit_per_order IS NULL OR items_profit IS NULL OR items_without_profit > 0
                THEN 'unknown'
            WHEN abs(profit_per_order - items_profit) < 0.005 THEN 'equal'
            ELSE 'different' END AS verdict
FROM totals
