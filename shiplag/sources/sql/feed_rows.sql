-- The typed feed without header rows.
-- uses: typed_feed
SELECT * FROM typed_feed WHERE NOT is_header
