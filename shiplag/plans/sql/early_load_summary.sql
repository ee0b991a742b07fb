-- The load summary of the feed rows received before 2025.
-- uses: order_feed = early_feed, load_summary
FROM load_summary
