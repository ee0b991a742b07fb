-- The revenue totals and the forecast summary after the purge.
-- uses: order_headers = purged_orders, forecast_figures
FROM forecast_figures
