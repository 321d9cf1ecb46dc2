SELECT 'clean_customers' AS source_table, customer_id AS record_key, affected_field, issue_type,
       json_object(
           'customer_id', coalesce(customer_id, 'NULL'),
           'customer_name', coalesce(customer_name, 'NULL'),
           'customer_email', coalesce(customer_email, 'NULL'),
           'segment', coalesce(segment, 'NULL'),
           'region', coalesce(region, 'NULL'),
           '_raw_segment', coalesce(_raw_segment, 'NULL'),
           '_raw_region', coalesce(_raw_region, 'NULL')
       )::VARCHAR AS record_data,
       _source_file
FROM checked_customers
JOIN quality_rules ON entity = 'customers' AND list_contains(failed, affected_field)
