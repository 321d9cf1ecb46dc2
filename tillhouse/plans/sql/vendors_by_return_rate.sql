SELECT row_number() OVER (ORDER BY return_rate_pct DESC, vendor_id, vendor_name)::INT AS rank,
       vendor_id, vendor_name, total_orders, return_order_count, return_rate_pct
FROM return_rate_by_vendor
