-- The returns fact with exact amounts, and with attributes in place of surrogate keys.
SELECT order_id, customer_id, vendor_id, timezone('UTC', return_date)::DATE AS return_date_key,
       refund_amount::DECIMAL(28, 6) AS refund_amount, return_reason, return_status, return_date,
       order_status, customer_name, segment, region
FROM clean_returns
LEFT JOIN clean_orders USING (order_id)
LEFT JOIN current_customers USING (customer_id)
LEFT JOIN clean_vendors USING (vendor_id)
