-- The revenue totals and the forecast summary in one row.
-- uses: revenue_at_risk, forecast_summary
SELECT total_revenue, pct_at_risk, months, slope, r2, projected_at_risk
FROM revenue_at_risk POSITIONAL JOIN forecast_summary
