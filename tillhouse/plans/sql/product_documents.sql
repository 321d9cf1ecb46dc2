SELECT product_id, concat(
    'Product: ', product_name, ' (ID: ', product_id, '). Brand: ', coalesce(brand, 'None'),
    '. Category: ', coalesce(category, 'None'), '. Total sales: $', coalesce(sold, 0),
    '. Total quantity sold: ', coalesce(units, 0), '. Total profit: $', coalesce(earned, 0),
    '. Order count: ', coalesce(orders, 0), '. Slow-moving: ', if(slow, 'YES (slow-moving)', 'No'),
    '. Active in regions: ', regions, '.'
) AS text
FROM (SELECT DISTINCT ON (product_id) * FROM clean_products ORDER BY product_name, brand, category)
LEFT JOIN (
    SELECT product_id, sum(total_sales::DECIMAL(28, 2)) AS sold, sum(total_quantity) AS units,
           sum(total_profit::DECIMAL(28, 2)) AS earned, sum(order_count) AS orders,
           bool_or(is_slow_moving) AS slow, string_agg(region, ', ' ORDER BY region) AS regions
    FROM slow_moving_products GROUP BY ALL
) USING (product_id)
