-- The names of the seven warehouse tables.
SELECT unnest(['categories', 'departments', 'customers', 'products', 'order_headers',
               'order_items', 'shipping']) AS table_name
