-- The load summary of the archived exports.
-- uses: order_feed = staged_feed, load_summary
FROM load_summary
