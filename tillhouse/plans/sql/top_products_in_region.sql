SELECT row_number() OVER (ORDER BY total_sales DESC, product_id, product_name, brand)::INT AS rank,
       product_id, product_name, brand, total_sales
FROM slow_moving_products
WHERE region = 'West'
QUALIFY rank <= 5
