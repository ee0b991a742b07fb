-- The least-squares line through monthly revenue, and the late rate.
-- uses: monthly_revenue, revenue_at_risk
SELECT count(*) AS months,
       if(months = 1, 0, regr_slope(total_revenue, month_index)) AS slope,
       avg(total_revenue) - slope * avg(month_index) AS intercept,
       (SELECT pct_at_risk / 100 FROM revenue_at_risk) AS late_rate
FROM monthly_revenue
