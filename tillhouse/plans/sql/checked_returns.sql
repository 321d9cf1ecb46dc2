-- Every raw return row, harmonised, with the fields whose rule it breaks.
SELECT *, list_filter([
    if(order_id IS NOT NULL, NULL, 'order_id'),
    if(refund_amount >= 0, NULL, 'refund_amount'),
    if(return_status IN ('Approved', 'Pending', 'Rejected'), NULL, 'return_status'),
    if(return_reason <> 'Unknown', NULL, 'return_reason'),
    if(return_date IS NOT NULL, NULL, 'return_date')
], lambda field: field IS NOT NULL) AS failed
FROM (
    SELECT
        coalesce(r.order_id, orderid) AS order_id,
        coalesce(r.return_reason, reason) AS _raw_return_reason,
        coalesce(r.return_status, status) AS _raw_return_status,
        coalesce(r.refund_amount, amount) AS _raw_refund_amount,
        coalesce(r.return_date, date_of_return) AS _raw_return_date,
        CASE trim(_raw_return_reason, ' ')
            WHEN '?' THEN 'Unknown' ELSE trim(_raw_return_reason, ' ')
        END AS return_reason,
        CASE upper(trim(_raw_return_status, ' '))
            WHEN 'APPRVD' THEN 'Approved' WHEN 'PENDG' THEN 'Pending' WHEN 'RJCTD' THEN 'Rejected'
            ELSE trim(_raw_return_status, ' ')
        END AS return_status,
        try_cast(
            regexp_replace(_raw_refund_amount, '[^0-9.-]', '', 'g') AS DOUBLE
        ) AS refund_amount,
        timezone('UTC', try_strptime(
            regexp_extract(
                _raw_return_date, '^(\d\d[-/]\d\d[-/]\d{4}|\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d)?)$'
            ),
            ['%m-%d-%Y', '%m/%d/%Y', '%Y-%m-%d', '%Y-%m-%dT%H:%M:%S']
        )) AS return_date,
        _source_file,
        _load_timestamp
    FROM raw_returns r
)
