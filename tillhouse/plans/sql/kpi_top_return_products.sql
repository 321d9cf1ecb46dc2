SELECT row_number() OVER (
           ORDER BY total_return_cost DESC, product_id, region, product_name, brand
       )::INT AS rank,
       product_id, product_name, region, total_return_cost, return_line_count
FROM product_return_impact
QUALIFY rank <= 5
