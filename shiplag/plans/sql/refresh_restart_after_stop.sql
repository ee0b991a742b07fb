-- The tables of the first load, and those of the whole feed.
-- uses: first_load = early_load_summary, full_load = load_summary
SELECT 'stopped' AS moment, table_name, rows_kept AS row_count, id_total FROM first_load
UNION ALL
SELECT 'resumed', table_name, rows_kept, id_total FROM full_load
