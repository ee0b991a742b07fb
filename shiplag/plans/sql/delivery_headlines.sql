-- The label and value of every row of the eight delivery reports.
-- uses: top_quantity_items, avg_late_risk_rate, shipping_mode_performance
-- uses: comparable_shipping_modes, monthly_late_risk, category_region_delay
-- uses: worst_category_regions, late_rate_by_mode
SELECT 'category_region_delay' AS report, category_name AS label, region, avg_delay AS value
FROM category_region_delay
UNION ALL
SELECT 'worst_category_regions', category_name, region, avg_delay FROM worst_category_regions
UNION ALL
SELECT 'top_quantity_items', item_id::VARCHAR, NULL, late_risk_rate FROM top_quantity_items
UNION ALL
SELECT 'avg_late_risk_rate', 'all', NULL, * FROM avg_late_risk_rate
UNION ALL
SELECT 'shipping_mode_performance', shipping_mode, NULL, actual_vs_scheduled_ratio
FROM shipping_mode_performance
UNION ALL
SELECT 'comparable_shipping_modes', shipping_mode, NULL, actual_vs_scheduled_ratio
FROM comparable_shipping_modes
UNION ALL
SELECT 'monthly_late_risk', year_month, NULL, late_risk FROM monthly_late_risk
UNION ALL
SELECT 'late_rate_by_mode', shipping_mode, NULL, late_rate FROM late_rate_by_mode
