-- Every raw order line, harmonised, with the fields whose rule it breaks.
SELECT *, list_filter([
    if(order_id IS NOT NULL, NULL, 'order_id'),
    if(product_id IS NOT NULL, NULL, 'product_id'),
    if(sales >= 0, NULL, 'sales'),
    if(quantity > 0, NULL, 'quantity'),
    if(discount BETWEEN 0 AND 1, NULL, 'discount')
], lambda field: field IS NOT NULL) AS failed
FROM (
    SELECT
        order_id,
        product_id,
        '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$' AS number_pattern,
        regexp_replace(r.sales, '[^0-9.-]', '', 'g') AS _raw_sales,
        try_cast(regexp_extract(_raw_sales, number_pattern) AS DOUBLE) AS sales,
        r.quantity AS _raw_quantity,
        try_cast(regexp_extract(r.quantity, '^ *[+-]?\d+ *$') AS INTEGER) AS quantity,
        r.discount AS _raw_discount,
        try_cast(regexp_extract(replace(r.discount, '%', ''), number_pattern) AS DOUBLE)
            / if(contains(r.discount, '%'), 100, 1) AS discount,
        try_cast(regexp_extract(r.profit, number_pattern) AS DOUBLE) AS profit,
        payment_type,
        _source_file,
        _load_timestamp
    FROM raw_transactions r
)
