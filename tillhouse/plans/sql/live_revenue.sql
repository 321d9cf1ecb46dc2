SELECT year(timezone('UTC', order_purchase_date))::INT AS year,
       month(timezone('UTC', order_purchase_date))::INT AS month,
       region,
       count(DISTINCT order_id) AS order_count,
       round(sum(sales::DECIMAL(28, 6)), 2)::DOUBLE AS total_sales,
       sum(quantity)::BIGINT AS total_quantity
FROM clean_orders
JOIN clean_transactions USING (order_id)
JOIN current_customers USING (customer_id)
GROUP BY ALL
