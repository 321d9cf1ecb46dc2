SELECT row_number() OVER (ORDER BY sum(sales) DESC, customer_id)::INT AS rank,
       customer_id, customer_name, region, sum(sales)::DOUBLE AS total_spend
FROM sales_facts
WHERE region IS NOT NULL
GROUP BY customer_id, customer_name, region
QUALIFY rank <= 10
