SELECT 'order_details' AS table_name, count(*) AS row_count FROM order_details
UNION ALL
SELECT 'flat_orders', count(*) FROM flat_orders
