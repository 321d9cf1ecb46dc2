SELECT customer_id, system_count, systems, returned_orders, total_refunded
FROM (
    SELECT customer_id, count(DISTINCT system)::INT AS system_count,
           string_agg(DISTINCT system, ', ' ORDER BY system) AS systems
    FROM (
        SELECT customer_id,
               regexp_replace(coalesce(string_split(_source_file, '/')[-2], ''), ' |%20', '', 'g')
                   AS system
        FROM clean_orders SEMI JOIN clean_returns USING (order_id)
    )
    GROUP BY customer_id
)
JOIN (
    SELECT customer_id, count(DISTINCT order_id) AS returned_orders,
           sum(refund_amount::DECIMAL(28, 6))::DOUBLE AS total_refunded
    FROM (SELECT DISTINCT customer_id, order_id FROM clean_orders)
    JOIN clean_returns USING (order_id)
    GROUP BY customer_id
) USING (customer_id)
WHERE system_count >= 2
