-- The sales fact with exact amounts, and with attributes in place of surrogate keys.
SELECT order_id, customer_id, product_id, vendor_id,
       timezone('UTC', order_purchase_date)::DATE AS order_date_key,
       sales::DECIMAL(28, 6) AS sales, quantity, discount::DECIMAL(28, 6) AS discount,
       profit::DECIMAL(28, 6) AS profit, ship_mode, order_status, order_purchase_date, payment_type,
       customer_name, segment, region, product_name, brand, category, vendor_name
FROM clean_orders
JOIN clean_transactions USING (order_id)
LEFT JOIN current_customers USING (customer_id)
LEFT JOIN clean_products USING (product_id)
LEFT JOIN clean_vendors USING (vendor_id)
