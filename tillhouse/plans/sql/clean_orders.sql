SELECT order_id, customer_id, vendor_id, ship_mode, order_status, order_purchase_date,
       _raw_order_date, _source_file, _load_timestamp
FROM checked_orders
WHERE len(failed) = 0
