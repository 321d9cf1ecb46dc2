SELECT slow.product_id, slow.product_name, slow.brand,
       slow.region AS from_region, slow.total_quantity AS from_quantity,
       brisk.region AS to_region, brisk.total_quantity AS to_quantity
FROM slow_moving_products slow
JOIN slow_moving_products brisk
    ON brisk.product_id = slow.product_id AND brisk.product_name = slow.product_name
    AND brisk.brand IS NOT DISTINCT FROM slow.brand
WHERE slow.is_slow_moving AND NOT brisk.is_slow_moving
    AND brisk.total_quantity > slow.total_quantity
QUALIFY 1 = row_number() OVER (
    PARTITION BY slow.product_id, slow.product_name, slow.brand, slow.region
    ORDER BY brisk.total_quantity DESC, brisk.region
)
