-- The refund bridge with exact amounts, and with attributes in place of surrogate keys.
SELECT order_id, product_id, return_date_key, return_reason, return_status, refund_amount,
       sales AS line_sales, total_order_sales,
       round((sales / nullif(total_order_sales, 0))::DECIMAL(38, 13), 4) AS allocation_weight,
       round((sales / nullif(total_order_sales, 0) * refund_amount)::DECIMAL(38, 10), 2)
           AS allocated_refund,
       product_name, brand, category
FROM return_facts
JOIN (
    SELECT *, sum(sales) OVER (PARTITION BY order_id) AS total_order_sales FROM sales_facts
) USING (order_id)
