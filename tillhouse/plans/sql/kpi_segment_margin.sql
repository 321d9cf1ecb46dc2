SELECT segment, sum(total_revenue::DECIMAL(28, 2))::DOUBLE AS total_revenue,
       round(avg(profit_margin_pct)::DECIMAL(38, 9), 2)::DOUBLE AS avg_margin_pct
FROM segment_profitability
GROUP BY segment
