-- The columns of the seven tables, each with no rows.
SELECT table_name,
       ordinal_position::BIGINT AS ordinal,
       column_name,
       replace(lower(data_type), 'varchar', 'string') AS data_type,
       0::BIGINT AS row_count
FROM information_schema.columns
WHERE table_name IN ('categories', 'departments', 'customers', 'products', 'order_headers',
                     'order_items', 'shipping')
