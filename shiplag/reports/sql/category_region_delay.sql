-- The rounded delay of every category and region with at least ten orders.
-- uses: category_delays
SELECT category_name, region, round_even(delay * 100, 0) / 100 + 0 AS avg_delay, number_of_orders
FROM category_delays
WHERE number_of_orders >= 10
