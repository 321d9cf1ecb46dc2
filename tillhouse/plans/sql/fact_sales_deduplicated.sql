SELECT order_id, customer_id, vendor_id, vendor_name, product_id, product_name, order_status,
       order_purchase_date, sales, quantity
FROM clean_transactions
JOIN (
    SELECT DISTINCT ON (order_id) * FROM clean_orders
    ORDER BY _load_timestamp DESC, _source_file, customer_id, vendor_id, ship_mode, order_status,
             order_purchase_date
) USING (order_id)
LEFT JOIN (
    SELECT DISTINCT ON (product_id) * FROM clean_products
    ORDER BY _load_timestamp DESC, _source_file, product_name
) USING (product_id)
LEFT JOIN (
    SELECT DISTINCT ON (vendor_id) * FROM clean_vendors
    ORDER BY _load_timestamp DESC, _source_file, vendor_name
) USING (vendor_id)
