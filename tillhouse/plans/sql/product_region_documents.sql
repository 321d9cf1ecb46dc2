SELECT product_id, region, concat(
    'Product-Region: ', product_name, ' in ', region, ' region. Brand: ', coalesce(brand, 'None'),
    '. Sales: $', total_sales::DECIMAL(28, 2), '. Quantity: ', total_quantity,
    '. Orders: ', order_count, '. Profit: $', coalesce(total_profit, 0)::DECIMAL(28, 2),
    '. Slow-moving in this region: ', if(is_slow_moving, 'YES', 'No'), '.'
) AS text
FROM slow_moving_products
