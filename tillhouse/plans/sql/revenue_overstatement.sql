SELECT region, round(sum(naive), 2)::DOUBLE AS naive_revenue,
       round(sum(once), 2)::DOUBLE AS true_revenue,
       round((100 * sum(naive - once) / nullif(sum(once), 0))::DECIMAL(38, 9), 2)::DOUBLE
           AS overstatement_pct
FROM (
    SELECT c.region, sales AS naive, 0 AS once
    FROM sales_facts JOIN clean_customers c USING (customer_id)
    UNION ALL
    SELECT region, 0, sales FROM sales_facts WHERE region IS NOT NULL
)
GROUP BY region
