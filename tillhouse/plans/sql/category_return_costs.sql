SELECT s.category, round(sold, 2)::DOUBLE AS total_sales, coalesce(lines, 0) AS return_line_count,
       coalesce(refunded, 0)::DOUBLE AS total_allocated_refund,
       round((100 * coalesce(refunded, 0) / nullif(sold, 0))::DECIMAL(38, 9), 2)::DOUBLE
           AS refund_share_pct
FROM (
    SELECT category, sum(sales) AS sold FROM sales_facts WHERE product_name IS NOT NULL GROUP BY ALL
) AS s
LEFT JOIN (
    SELECT category, count(*) AS lines, sum(allocated_refund) AS refunded
    FROM refund_allocations WHERE product_name IS NOT NULL GROUP BY ALL
) AS r ON s.category IS NOT DISTINCT FROM r.category
