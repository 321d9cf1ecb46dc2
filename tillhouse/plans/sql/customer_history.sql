SELECT customer_id, (row_number() OVER loads)::INT AS version,
       customer_name, customer_email, segment, city, state, region,
       _load_timestamp AS valid_from, lead(_load_timestamp) OVER loads AS valid_to,
       lead(_load_timestamp) OVER loads IS NULL AS is_current
FROM (
    SELECT *
    FROM (
        SELECT *, [customer_name, customer_email, segment, city, state, region] AS attributes
        FROM clean_customers
        QUALIFY 1 = row_number() OVER (
            PARTITION BY customer_id, _load_timestamp
            ORDER BY customer_email IS NULL, _source_file,
                     customer_name, customer_email, segment, city, state, region
        )
    )
    QUALIFY attributes IS DISTINCT FROM
            lag(attributes) OVER (PARTITION BY customer_id ORDER BY _load_timestamp)
)
WINDOW loads AS (PARTITION BY customer_id ORDER BY _load_timestamp)
