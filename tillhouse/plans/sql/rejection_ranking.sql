SELECT *,
       row_number() OVER (PARTITION BY dimension ORDER BY rejected_count DESC, label)::INT AS rank
FROM (
    SELECT 'entity' AS dimension, source_table[7:] AS label, count(*) AS rejected_count
    FROM rejected_records GROUP BY ALL
    UNION ALL
    SELECT 'issue_type', issue_type, count(*) FROM rejected_records GROUP BY ALL
)
