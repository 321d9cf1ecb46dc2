-- Every raw order row, harmonised, with the fields whose rule it breaks.
SELECT *, list_filter([
    if(order_id IS NOT NULL, NULL, 'order_id'),
    if(customer_id IS NOT NULL, NULL, 'customer_id'),
    if(ship_mode IN ('First Class', 'Second Class', 'Standard Class', 'Same Day'),
       NULL, 'ship_mode'),
    if(order_status IN (
        'canceled', 'created', 'delivered', 'invoiced', 'processing', 'shipped', 'unavailable'
    ), NULL, 'order_status'),
    if(order_purchase_date IS NOT NULL, NULL, 'order_purchase_date')
], lambda field: field IS NOT NULL) AS failed
FROM (
    SELECT
        order_id,
        customer_id,
        vendor_id,
        r.ship_mode AS sent_ship_mode,
        r.order_status AS sent_order_status,
        trim(r.ship_mode, ' ') AS _raw_ship_mode,
        CASE
            WHEN _raw_ship_mode IN ('1st', '1st Class') THEN 'First Class'
            WHEN _raw_ship_mode IN ('2nd', '2nd Class') THEN 'Second Class'
            WHEN _raw_ship_mode IN ('Std', 'Std Class') THEN 'Standard Class'
            ELSE _raw_ship_mode
        END AS ship_mode,
        lower(trim(r.order_status, ' ')) AS order_status,
        r.order_purchase_date AS _raw_order_date,
        timezone('UTC', try_strptime(
            regexp_extract(
                r.order_purchase_date,
                '^(\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d)( \d\d:\d\d|T\d\d:\d\d:\d\d)?$'
            ),
            ['%m/%d/%Y %H:%M', '%Y-%m-%d %H:%M', '%m/%d/%Y', '%Y-%m-%d', '%Y-%m-%dT%H:%M:%S']
        )) AS order_purchase_date,
        _source_file,
        _load_timestamp
    FROM raw_orders r
)
