SELECT 'clean_returns' AS source_table, order_id AS record_key, affected_field, issue_type,
       json_object(
           'order_id', coalesce(order_id, 'NULL'),
           'return_reason', coalesce(return_reason, 'NULL'),
           'return_status', coalesce(return_status, 'NULL'),
           'refund_amount', coalesce(refund_amount::VARCHAR, 'NULL'),
           'return_date', coalesce(timezone('UTC', return_date)::VARCHAR, 'NULL'),
           '_raw_return_reason', coalesce(_raw_return_reason, 'NULL'),
           '_raw_return_status', coalesce(_raw_return_status, 'NULL'),
           '_raw_refund_amount', coalesce(_raw_refund_amount, 'NULL'),
           '_raw_return_date', coalesce(_raw_return_date, 'NULL')
       )::VARCHAR AS record_data,
       _source_file
FROM checked_returns
JOIN quality_rules ON entity = 'returns' AND list_contains(failed, affected_field)
