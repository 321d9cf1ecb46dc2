SELECT row_number() OVER (ORDER BY sum(allocated_refund) DESC, product_name)::INT AS rank,
       product_name, sum(allocated_refund)::DOUBLE AS total_allocated_refund
FROM refund_allocations
WHERE product_name IS NOT NULL
GROUP BY product_name
QUALIFY rank <= 10
