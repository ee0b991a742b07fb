-- The archived exports' records in the shape of the feed.
-- uses: csv_stage_records
SELECT *, NULL::TIMESTAMP AS received_at FROM csv_stage_records
