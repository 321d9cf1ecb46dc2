-- Every raw product row, harmonised, with the fields whose rule it breaks.
SELECT
    product_id,
    trim(r.product_name, ' ') AS product_name,
    trim(brand, ' ') AS brand,
    trim(categories, ' ') AS category,
    try_cast(trunc(try_cast(
        regexp_extract(upc, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE
    )) AS BIGINT)::VARCHAR AS upc,
    _source_file,
    _load_timestamp,
    if(product_id IS NULL, ['product_id'], [])
        || if(r.product_name IS NULL, ['product_name'], []) AS failed
FROM raw_products r
