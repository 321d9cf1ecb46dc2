SELECT customer_id, customer_name, customer_email, segment, city, state, region,
       _source_file, _load_timestamp
FROM checked_customers
WHERE len(failed) = 0
