SELECT *
FROM clean_customers
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id
    ORDER BY _load_timestamp DESC, customer_email IS NULL, _source_file,
             customer_name, customer_email, segment, city, state, region
)
