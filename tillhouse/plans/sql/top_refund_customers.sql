SELECT row_number() OVER (ORDER BY sum(refund_amount) DESC, customer_name, region)::INT AS rank,
       customer_name, region, sum(refund_amount)::DOUBLE AS total_refunded
FROM return_facts
WHERE region IS NOT NULL
GROUP BY customer_name, region
QUALIFY rank <= 10
