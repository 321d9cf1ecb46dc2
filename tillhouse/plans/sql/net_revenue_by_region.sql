SELECT year(day)::INT AS year, month(day)::INT AS month, region,
       round(sum(gross), 2)::DOUBLE AS gross_revenue,
       round(sum(canceled), 2)::DOUBLE AS canceled_revenue,
       round(sum(refunded), 2)::DOUBLE AS approved_refunds,
       round(sum(gross) - sum(canceled) - sum(refunded), 2)::DOUBLE AS net_revenue
FROM (
    SELECT order_date_key AS day, region, sales AS gross,
           if(order_status = 'canceled', sales, 0) AS canceled, 0 AS refunded
    FROM sales_facts
    UNION ALL
    SELECT return_date_key, region, 0, 0, refund_amount
    FROM return_facts
    WHERE return_status = 'Approved' AND order_status != 'canceled'
)
WHERE region IS NOT NULL
GROUP BY ALL
