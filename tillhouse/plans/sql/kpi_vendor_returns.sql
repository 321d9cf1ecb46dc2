SELECT vendor_id, vendor_name,
       sum(sold)::DOUBLE AS total_sales,
       sum(return_count)::BIGINT AS total_returns,
       sum(refunded)::DOUBLE AS total_refunded,
       round((100 * total_returns / greatest(sum(sold), 1))::DECIMAL(38, 12), 2)::DOUBLE
           AS return_rate,
       (sum(return_count) FILTER (is_first))::BIGINT AS unrepeated_returns,
       (sum(refunded) FILTER (is_first))::DOUBLE AS unrepeated_refunded
FROM (
    SELECT vendor_id, vendor_name, return_count, total_sales::DECIMAL(28, 2) AS sold,
           total_allocated_refund::DECIMAL(28, 2) AS refunded,
           row_number() OVER (PARTITION BY vendor_id, vendor_name, product_id) = 1 AS is_first
    FROM vendor_product_performance
)
GROUP BY vendor_id, vendor_name
