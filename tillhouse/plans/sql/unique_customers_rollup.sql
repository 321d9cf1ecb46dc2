SELECT region, year, month, count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT order_id) AS order_count
FROM (
    SELECT region, customer_id, order_id,
           year(timezone('UTC', order_purchase_date))::INT AS year,
           month(timezone('UTC', order_purchase_date))::INT AS month
    FROM clean_orders
    JOIN current_customers USING (customer_id)
    SEMI JOIN clean_transactions USING (order_id)
)
GROUP BY ROLLUP (region, year, month)
