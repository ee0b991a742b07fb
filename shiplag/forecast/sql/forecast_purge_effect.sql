-- The same figures before and after the purge.
-- uses: unpurged = forecast_figures, purged = purged_forecast_figures
SELECT 'stored' AS basis, * FROM unpurged UNION ALL SELECT 'purged', * FROM purged
