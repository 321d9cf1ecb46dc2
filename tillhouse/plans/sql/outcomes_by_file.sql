SELECT entity, _source_file, count(*) FILTER (len(failed) = 0) AS clean_rows,
       sum(len(failed))::BIGINT AS quarantine_rows
FROM checked_rows
GROUP BY ALL
