SELECT vendor_id, count(*) AS product_count,
       count(*) FILTER (refund > 0) AS refunded_product_count,
       sum(refund)::DOUBLE AS total_allocated_refund,
       if(sum(refund) = 0, NULL, first(product_id ORDER BY refund DESC, product_id))
           AS top_product_id,
       round((100 * max(refund) / nullif(sum(refund), 0))::DECIMAL(38, 9), 2)::DOUBLE
           AS top_share_pct
FROM (
    SELECT DISTINCT vendor_id, product_id, total_allocated_refund::DECIMAL(28, 2) AS refund
    FROM vendor_product_performance
)
GROUP BY vendor_id
