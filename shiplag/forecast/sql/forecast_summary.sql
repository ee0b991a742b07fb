-- The line, its R squared from the residuals, and the projected totals.
-- uses: monthly_revenue, revenue_line, revenue_trend
WITH totals AS (
    SELECT sum((total_revenue - trend_revenue) ** 2) AS residual,
           var_pop(total_revenue) * count(total_revenue) AS variation,
           sum(trend_revenue) FILTER (is_forecast) AS projected
    FROM revenue_trend LEFT JOIN monthly_revenue USING (month_index)
)
SELECT months, slope, intercept,
       CASE WHEN months > 1 THEN 1 - coalesce(residual / nullif(variation, 0), 0) END AS r2,
       late_rate,
       projected AS projected_revenue,
       projected * late_rate AS projected_at_risk,
       format('${:,}', round_even(projected_at_risk, 0)::HUGEINT) AS projected_label
FROM revenue_line POSITIONAL JOIN totals
