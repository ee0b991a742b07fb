-- A line refitted on the first k months, for every k, at each of the next twelve that exist.
-- uses: monthly_revenue
WITH fits AS (
    SELECT next.month_index AS history_months,
           regr_slope(past.total_revenue, past.month_index) AS slope,
           regr_intercept(past.total_revenue, past.month_index) AS intercept,
           sum(past.revenue_at_risk) / nullif(sum(past.total_revenue), 0) AS rate
    FROM monthly_revenue AS next JOIN monthly_revenue AS past ON past.month_index < next.month_index
    WHERE next.month_index >= 2
    GROUP BY ALL
)
SELECT history_months, month_index - history_months + 1 AS horizon, order_month,
       (intercept + slope * month_index) * rate AS forecast_at_risk,
       revenue_at_risk AS actual_at_risk
FROM fits JOIN monthly_revenue ON month_index BETWEEN history_months AND history_months + 11
