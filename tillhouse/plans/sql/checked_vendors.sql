-- Every raw vendor row, harmonised, with the fields whose rule it breaks.
SELECT
    trim(r.vendor_id, ' ') AS vendor_id,
    trim(r.vendor_name, ' ') AS vendor_name,
    _source_file,
    _load_timestamp,
    if(r.vendor_id IS NULL, ['vendor_id'], [])
        || if(r.vendor_name IS NULL, ['vendor_name'], []) AS failed
FROM raw_vendors r
