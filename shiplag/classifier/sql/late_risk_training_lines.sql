-- The classifier's inputs and flag for every line.
-- uses: classifier_lines
SELECT * EXCLUDE (order_id, order_month, revenue) FROM classifier_lines
