SELECT field, raw_value, mapped_value, NOT list_contains(failed, field) AS is_valid,
       count(*) AS row_count
FROM (
    SELECT 'segment' AS field, _raw_segment AS raw_value, segment AS mapped_value, failed
    FROM checked_customers
    UNION ALL SELECT 'region', _raw_region, region, failed FROM checked_customers
    UNION ALL SELECT 'ship_mode', sent_ship_mode, ship_mode, failed FROM checked_orders
    UNION ALL SELECT 'order_status', sent_order_status, order_status, failed FROM checked_orders
    UNION ALL SELECT 'return_status', _raw_return_status, return_status, failed FROM checked_returns
)
GROUP BY ALL
