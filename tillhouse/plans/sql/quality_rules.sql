SELECT * FROM (VALUES
    ('customers', 'customer_id', 'customer_id_present', 'missing_value'),
    ('customers', 'customer_name', 'customer_name_present', 'missing_value'),
    ('customers', 'segment', 'valid_segment', 'invalid_value'),
    ('customers', 'region', 'valid_region', 'invalid_value'),
    ('orders', 'order_id', 'order_id_present', 'missing_value'),
    ('orders', 'customer_id', 'customer_id_present', 'missing_value'),
    ('orders', 'ship_mode', 'valid_ship_mode', 'invalid_value'),
    ('orders', 'order_status', 'valid_order_status', 'invalid_value'),
    ('orders', 'order_purchase_date', 'parseable_order_date', 'parse_failure'),
    ('transactions', 'order_id', 'order_id_present', 'missing_value'),
    ('transactions', 'product_id', 'product_id_present', 'missing_value'),
    ('transactions', 'sales', 'non_negative_sales', 'out_of_range'),
    ('transactions', 'quantity', 'positive_quantity', 'out_of_range'),
    ('transactions', 'discount', 'valid_discount_range', 'out_of_range'),
    ('returns', 'order_id', 'order_id_present', 'missing_value'),
    ('returns', 'refund_amount', 'non_negative_refund', 'out_of_range'),
    ('returns', 'return_status', 'valid_return_status', 'invalid_value'),
    ('returns', 'return_reason', 'valid_return_reason', 'invalid_value'),
    ('returns', 'return_date', 'parseable_return_date', 'parse_failure'),
    ('products', 'product_id', 'product_id_present', 'missing_value'),
    ('products', 'product_name', 'product_name_present', 'missing_value'),
    ('vendors', 'vendor_id', 'vendor_id_present', 'missing_value'),
    ('vendors', 'vendor_name', 'vendor_name_present', 'missing_value')
) AS rules (entity, affected_field, rule_name, issue_type)
