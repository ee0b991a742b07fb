-- The fifteen longest delays among categories and regions with at least ten orders.
-- uses: category_delays
SELECT row_number() OVER (ORDER BY delay DESC NULLS LAST, category_name, region NULLS FIRST)
           AS place,
       category_name, region, round_even(delay * 100, 0) / 100 + 0 AS avg_delay, number_of_orders,
       category_name || ' - ' || region AS combo
FROM category_delays
WHERE number_of_orders >= 10
QUALIFY place <= 15
