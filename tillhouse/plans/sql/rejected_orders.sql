SELECT 'clean_orders' AS source_table, order_id AS record_key, affected_field, issue_type,
       json_object(
           'order_id', coalesce(order_id, 'NULL'),
           'customer_id', coalesce(customer_id, 'NULL'),
           'vendor_id', coalesce(vendor_id, 'NULL'),
           'ship_mode', coalesce(ship_mode, 'NULL'),
           'order_status', coalesce(order_status, 'NULL'),
           '_raw_ship_mode', coalesce(_raw_ship_mode, 'NULL'),
           '_raw_order_status', coalesce(order_status, 'NULL'),
           '_raw_order_date', coalesce(_raw_order_date, 'NULL')
       )::VARCHAR AS record_data,
       _source_file
FROM checked_orders
JOIN quality_rules ON entity = 'orders' AND list_contains(failed, affected_field)
