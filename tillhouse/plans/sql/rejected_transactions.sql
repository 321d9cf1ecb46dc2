SELECT 'clean_transactions' AS source_table, order_id AS record_key, affected_field, issue_type,
       json_object(
           'order_id', coalesce(order_id, 'NULL'),
           'product_id', coalesce(product_id, 'NULL'),
           'sales', coalesce(sales::VARCHAR, 'NULL'),
           'quantity', coalesce(quantity::VARCHAR, 'NULL'),
           'discount', coalesce(discount::VARCHAR, 'NULL'),
           '_raw_sales', coalesce(_raw_sales, 'NULL'),
           '_raw_quantity', coalesce(_raw_quantity, 'NULL'),
           '_raw_discount', coalesce(_raw_discount, 'NULL')
       )::VARCHAR AS record_data,
       _source_file
FROM checked_transactions
JOIN quality_rules ON entity = 'transactions' AND list_contains(failed, affected_field)
