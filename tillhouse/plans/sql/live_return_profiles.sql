SELECT customer_id,
       count(*) AS total_returns,
       sum(refund_amount::DECIMAL(28, 6))::DOUBLE AS total_refund_value,
       count(DISTINCT return_reason) AS distinct_reason_count,
       count(*) FILTER (return_status = 'Approved') AS approved_count,
       max(return_date) AS last_return_date
FROM clean_returns JOIN (SELECT DISTINCT order_id, customer_id FROM clean_orders) USING (order_id)
GROUP BY customer_id
