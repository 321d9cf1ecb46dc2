SELECT customer_id,
       (20 * many::INT + 25 * much::INT + 20 * dear::INT + 15 * approved::INT + 20 * varied::INT)
           AS anomaly_score,
       concat_ws(
           ', ',
           if(many, 'high_return_count (20)', NULL),
           if(much, 'high_total_refund (25)', NULL),
           if(dear, 'high_avg_refund (20)', NULL),
           if(approved, 'high_approval_rate (15)', NULL),
           if(varied, 'multiple_reasons (20)', NULL)
       ) AS rules_violated
FROM (
    SELECT customer_id,
           total_returns > (SELECT p75_returns FROM anomaly_thresholds) AS many,
           total_refund_value > (SELECT p75_refund FROM anomaly_thresholds) AS much,
           avg_refund_per_return > (SELECT p75_avg_refund FROM anomaly_thresholds) AS dear,
           approval_rate_pct > 90 AND total_returns >= 2 AS approved,
           distinct_reason_count >= 3 AS varied
    FROM customer_return_history
)
