-- The backtest's errors by months ahead.
-- uses: forecast_backtest
SELECT horizon, count(*) AS forecasts, avg(miss) AS bias, avg(abs(miss)) AS mean_absolute_error,
       sum(abs(miss)) / nullif(sum(actual_at_risk), 0) AS relative_error
FROM (SELECT *, forecast_at_risk - actual_at_risk AS miss FROM forecast_backtest)
GROUP BY horizon
