SELECT row_number() OVER (ORDER BY total_quantity, product_id, region, product_name, brand) AS rank,
       product_id, product_name, region, total_sales, total_quantity
FROM slow_moving_products
WHERE is_slow_moving
