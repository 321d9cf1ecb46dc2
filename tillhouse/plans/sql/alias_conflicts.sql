SELECT entity, record_key, field, kept_value,
       unnest(list_distinct(list_filter(sent, lambda value: value <> kept_value))) AS ignored_value,
       _source_file
FROM (
    SELECT *, list_any_value(sent) AS kept_value
    FROM (
        SELECT 'customers' AS entity, _source_file,
               coalesce(customer_id, customerid, cust_id, customer_identifier) AS record_key,
               unnest(['customer_id', 'customer_name', 'customer_email', 'segment']) AS field,
               unnest([
                   [customer_id, customerid, cust_id, customer_identifier],
                   [customer_name, full_name],
                   [customer_email, email_address],
                   [segment, customer_segment]
               ]) AS sent
        FROM raw_customers
        UNION ALL
        SELECT 'returns', _source_file, coalesce(order_id, orderid),
               unnest([
                   'order_id', 'return_reason', 'return_status', 'refund_amount', 'return_date'
               ]),
               unnest([
                   [order_id, orderid], [return_reason, reason], [return_status, status],
                   [refund_amount, amount], [return_date, date_of_return]
               ])
        FROM raw_returns
    )
)
