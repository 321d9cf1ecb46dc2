SELECT sum(total_revenue::DECIMAL(28, 2))::DOUBLE AS grand_total_revenue,
       sum(total_profit::DECIMAL(28, 2))::DOUBLE AS grand_total_profit,
       sum(total_quantity)::BIGINT AS grand_total_units,
       sum(order_count)::BIGINT AS grand_total_orders
FROM monthly_revenue_by_region
