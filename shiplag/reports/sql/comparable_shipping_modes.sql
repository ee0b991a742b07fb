-- The modes that have a ratio, with label and bar heights.
-- uses: shipping_mode_performance
SELECT *,
       round(actual_vs_scheduled_ratio::DECIMAL(18, 4), 2) || '×' AS ratio_label,
       greatest(total_days_actual, total_days_scheduled) AS peak_days,
       max(peak_days) OVER () AS overall_peak_days
FROM shipping_mode_performance
WHERE actual_vs_scheduled_ratio IS NOT NULL
