-- The actual and fitted months followed by twelve forecast ones.
-- uses: monthly_revenue, revenue_line
SELECT month_index, order_month, monthly_revenue.revenue_at_risk,
       intercept + slope * month_index AS trend_revenue,
       trend_revenue * late_rate AS trend_at_risk,
       month_index >= months AS is_forecast
FROM (SELECT *, unnest(range(months + 12)) AS month_index FROM revenue_line WHERE months > 0)
LEFT JOIN monthly_revenue USING (month_index)
