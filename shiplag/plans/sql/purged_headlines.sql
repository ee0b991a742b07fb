-- The delivery, revenue and model figures of the purged tables.
-- uses: order_headers = purged_orders, avg_late_risk_rate, forecast_figures, labelled_lines
SELECT (FROM avg_late_risk_rate) AS avg_late_risk_rate,
       total_revenue, pct_at_risk, r2, projected_at_risk,
       (SELECT count(*) FROM labelled_lines) AS model_lines
FROM forecast_figures
