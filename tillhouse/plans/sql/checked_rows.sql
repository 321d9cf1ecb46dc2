-- The verdict on every raw row of every entity.
SELECT 'customers' AS entity, customer_id AS record_key, failed, _source_file, _load_timestamp
FROM checked_customers
UNION ALL
SELECT 'orders', order_id, failed, _source_file, _load_timestamp FROM checked_orders
UNION ALL
SELECT 'transactions', order_id, failed, _source_file, _load_timestamp FROM checked_transactions
UNION ALL
SELECT 'returns', order_id, failed, _source_file, _load_timestamp FROM checked_returns
UNION ALL
SELECT 'products', product_id, failed, _source_file, _load_timestamp FROM checked_products
UNION ALL
SELECT 'vendors', vendor_id, failed, _source_file, _load_timestamp FROM checked_vendors
