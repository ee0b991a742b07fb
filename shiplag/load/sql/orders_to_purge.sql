-- The orders of the incomplete months.
-- uses: dated_orders, incomplete_months
SELECT order_id, customer_id, year_month
FROM dated_orders JOIN incomplete_months ON year_month = order_month
WHERE is_incomplete
