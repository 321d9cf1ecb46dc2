SELECT count(*) AS profile_count,
       greatest(quantile_disc(total_returns, 0.75), 3) AS p75_returns,
       quantile_disc(total_refund_value, 0.75) AS p75_refund,
       quantile_disc(avg_refund_per_return, 0.75) AS p75_avg_refund
FROM customer_return_history
