-- The twelve forecast months.
-- uses: revenue_trend
SELECT month_index, trend_revenue AS future_revenue, trend_at_risk AS future_at_risk
FROM revenue_trend
WHERE is_forecast
