SELECT l.order_id, product_id, sales, quantity, l._load_timestamp AS line_loaded_at,
       o.order_id IS NOT NULL AS matched, customer_id, vendor_id, order_purchase_date
FROM clean_transactions l
LEFT JOIN clean_orders o
    ON o.order_id = l.order_id
    AND abs(epoch_us(o._load_timestamp) - epoch_us(l._load_timestamp)) <= 720 * 3600e6
