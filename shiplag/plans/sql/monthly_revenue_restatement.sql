-- The monthly figures before and after merging the feed.
-- uses: earlier = monthly_lines, later = merged_monthly_lines
SELECT order_month,
       coalesce(earlier.lines, 0) AS lines_before, coalesce(later.lines, 0) AS lines_after,
       coalesce(earlier.revenue, 0) AS revenue_before, coalesce(later.revenue, 0) AS revenue_after,
       coalesce(earlier.at_risk, 0) AS at_risk_before, coalesce(later.at_risk, 0) AS at_risk_after
FROM earlier FULL JOIN later USING (order_month)
