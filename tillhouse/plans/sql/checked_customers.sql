-- Every raw customer row, harmonised, with the fields whose rule it breaks.
SELECT *, list_filter([
    if(customer_id IS NOT NULL, NULL, 'customer_id'),
    if(customer_name IS NOT NULL, NULL, 'customer_name'),
    if(segment IN ('Consumer', 'Corporate', 'Home Office'), NULL, 'segment'),
    if(region IN ('East', 'West', 'South', 'Central', 'North'), NULL, 'region')
], lambda field: field IS NOT NULL) AS failed
FROM (
    SELECT
        coalesce(r.customer_id, customerid, cust_id, customer_identifier) AS customer_id,
        coalesce(r.customer_name, full_name) AS customer_name,
        coalesce(r.customer_email, email_address) AS customer_email,
        coalesce(r.segment, customer_segment) AS _raw_segment,
        CASE upper(trim(_raw_segment, ' '))
            WHEN 'CONS' THEN 'Consumer' WHEN 'COSUMER' THEN 'Consumer'
            WHEN 'CORP' THEN 'Corporate' WHEN 'HO' THEN 'Home Office'
            ELSE trim(_raw_segment, ' ')
        END AS segment,
        list_has_any(
            string_split(_source_file, '/')[:-2], ['Region 4', 'Region%204', 'Region4']
        ) AS is_swapped,
        if(is_swapped, r.state, r.city) AS city,
        if(is_swapped, r.city, r.state) AS state,
        r.region AS _raw_region,
        CASE upper(trim(r.region, ' '))
            WHEN 'W' THEN 'West' WHEN 'S' THEN 'South' ELSE trim(r.region, ' ')
        END AS region,
        _source_file,
        _load_timestamp
    FROM raw_customers r
)
