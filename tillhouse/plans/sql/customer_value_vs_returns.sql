SELECT customer_id, region,
       coalesce(orders, 0) AS order_count,
       round(coalesce(sold, 0), 2)::DOUBLE AS total_sales,
       coalesce(returned, 0) AS return_order_count,
       round(coalesce(refunded, 0), 2)::DOUBLE AS total_refunded,
       round((100 * return_order_count / orders)::DECIMAL(38, 9), 2)::DOUBLE AS return_rate_pct
FROM current_customers
LEFT JOIN (
    SELECT customer_id, count(DISTINCT order_id) AS orders, sum(sales) AS sold
    FROM sales_facts GROUP BY ALL
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(DISTINCT order_id) AS returned, sum(refund_amount) AS refunded
    FROM return_facts GROUP BY ALL
) USING (customer_id)
