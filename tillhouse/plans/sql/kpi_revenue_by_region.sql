SELECT region, sum(total_revenue::DECIMAL(28, 2))::DOUBLE AS total_revenue,
       sum(total_profit::DECIMAL(28, 2))::DOUBLE AS total_profit
FROM monthly_revenue_by_region
GROUP BY region
