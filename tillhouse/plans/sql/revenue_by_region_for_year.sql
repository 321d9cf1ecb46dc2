SELECT region, sum(sales)::DOUBLE AS total_revenue,
       row_number() OVER (ORDER BY sum(sales) DESC, region)::INT AS rank
FROM sales_facts
WHERE region IS NOT NULL AND year(order_date_key) = 2018
GROUP BY region
