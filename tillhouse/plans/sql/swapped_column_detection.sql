SELECT _source_file,
       count(*) FILTER (city IS NOT NULL AND state IS NOT NULL) AS checked_rows,
       count(*) FILTER (
           lower(trim(city, ' ')) IN (SELECT lower(trim(state_name, ' ')) FROM known_states)
           AND lower(trim(state, ' ')) NOT IN (
               SELECT lower(trim(state_name, ' ')) FROM known_states
           )
       ) AS swapped_rows,
       swapped_rows > checked_rows / 2 AS is_swapped
FROM raw_customers
GROUP BY _source_file
