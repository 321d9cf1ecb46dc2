SELECT order_id, round(refunds, 2)::DOUBLE AS refunded, round(sold, 2)::DOUBLE AS order_sales,
       coalesce(shares, 0)::DOUBLE AS allocated,
       round(refunds - coalesce(shares, 0), 2)::DOUBLE AS unallocated,
       CASE
           WHEN sold IS NULL THEN 'no_lines'
           WHEN sold = 0 THEN 'zero_sales'
           WHEN refunds > sold THEN 'over_refunded'
           ELSE 'allocated'
       END AS outcome
FROM (SELECT order_id, sum(refund_amount) AS refunds FROM return_facts GROUP BY ALL)
LEFT JOIN (SELECT order_id, sum(sales) AS sold FROM sales_facts GROUP BY ALL) USING (order_id)
LEFT JOIN (
    SELECT order_id, sum(allocated_refund) AS shares FROM refund_allocations GROUP BY ALL
) USING (order_id)
