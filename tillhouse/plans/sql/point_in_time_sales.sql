SELECT order_id, fact.customer_id, product_id, order_purchase_date, sales::DOUBLE AS sales,
       version, past.region, past.segment, fact.region AS current_region,
       coalesce(order_purchase_date < valid_from, false) AS before_first_version
FROM sales_facts AS fact
LEFT JOIN customer_history AS past
    ON past.customer_id = fact.customer_id
   AND (version = 1 OR valid_from <= order_purchase_date)
   AND (is_current OR order_purchase_date < valid_to)
