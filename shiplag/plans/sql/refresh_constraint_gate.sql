-- The violations of a load that leaves repeated ids unresolved, and whether it may be published.
-- uses: categories = unresolved_categories, departments = load_departments
-- uses: customers = load_customers, products = load_products, order_headers = load_orders
-- uses: order_items = unresolved_items, shipping = load_shipping, warehouse_constraint_report
SELECT *, bool_and(violations = 0 OR rule = 'foreign_key') OVER () AS published
FROM warehouse_constraint_report
