-- The feed rows that name a department.
-- uses: feed_rows
SELECT n_department_id AS id, department_name, received_at
FROM feed_rows
WHERE department_id <> '' AND department_name <> ''
