SELECT count(*) AS total_product_regions,
       sum(total_return_cost::DECIMAL(28, 2))::DOUBLE AS total_return_cost,
       round(avg(avg_return_cost::DECIMAL(28, 2))::DECIMAL(38, 9), 2)::DOUBLE
           AS overall_avg_return_cost
FROM product_return_impact
