SELECT customer_id, customer_name, segment, region, total_returns, total_refund_value,
       avg_refund_per_return, approval_rate_pct AS approval_rate, distinct_reason_count,
       return_reasons, anomaly_score, rules_violated
FROM customer_return_history JOIN anomaly_scores USING (customer_id)
WHERE anomaly_score >= 40
