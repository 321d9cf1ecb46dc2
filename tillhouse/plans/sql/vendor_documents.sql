SELECT vendor_id, concat(
    'Vendor: ', vendor_name, ' (ID: ', vendor_id, '). Total orders: ', total_orders,
    '. Total sales: $', total_sales::DECIMAL(28, 2), '. Return orders: ', return_order_count,
    '. Total refunded: $', total_refunded::DECIMAL(28, 2),
    '. Return rate: ', round(return_rate_pct::DECIMAL(28, 2), 1), '%.'
) AS text
FROM return_rate_by_vendor
