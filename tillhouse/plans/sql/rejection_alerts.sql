SELECT entity, timezone('UTC', _load_timestamp)::DATE AS load_date,
       count(*) AS raw_rows,
       count(*) FILTER (len(failed) > 0) AS rejected_rows,
       round((100 * rejected_rows / raw_rows)::DECIMAL(38, 9), 2)::DOUBLE AS rejection_rate_pct,
       100 * rejected_rows > 5 * raw_rows AS is_alert
FROM checked_rows
GROUP BY entity, load_date
