SELECT order_id, return_reason, return_status, refund_amount, return_date,
       _raw_return_reason, _raw_return_status, _raw_refund_amount, _raw_return_date,
       _source_file, _load_timestamp
FROM checked_returns
WHERE len(failed) = 0
