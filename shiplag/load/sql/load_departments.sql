-- Each department's smallest name.
-- uses: usable_departments
SELECT id, min(department_name) AS department_name FROM usable_departments GROUP BY id
