-- The shipped orders of known customers.
-- uses: shipped_orders
SELECT shipped_orders.*, segment FROM shipped_orders JOIN customers ON customers.id = customer_id
