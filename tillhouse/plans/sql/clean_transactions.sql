SELECT order_id, product_id, sales, quantity, discount, profit, payment_type,
       _raw_sales, _raw_quantity, _raw_discount, _source_file, _load_timestamp
FROM checked_transactions
WHERE len(failed) = 0
