SELECT entity, record_key, coalesce(array_to_string(list_sort(failed), ','), '') AS failed_fields,
       len(failed) > 0 AS has_any_failure, _source_file
FROM checked_rows
