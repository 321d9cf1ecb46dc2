SELECT entity,
       regexp_replace(coalesce(string_split(_source_file, '/')[-2], ''), ' |%20', '', 'g')
           AS source_system,
       CASE regexp_replace(text, '[0-9]', '9', 'g')
           WHEN '99/99/9999' THEN 'MM/dd/yyyy'
           WHEN '9999-99-99' THEN 'yyyy-MM-dd'
           WHEN '9999-99-99T99:99:99' THEN 'yyyy-MM-dd''T''HH:mm:ss'
           WHEN '99/99/9999 99:99' THEN if(entity = 'orders', 'MM/dd/yyyy HH:mm', NULL)
           WHEN '9999-99-99 99:99' THEN if(entity = 'orders', 'yyyy-MM-dd HH:mm', NULL)
           WHEN '99-99-9999' THEN if(entity = 'returns', 'MM-dd-yyyy', NULL)
       END AS date_format,
       count(*) AS row_count,
       count(*) - count(instant) AS unreadable_count
FROM (
    SELECT 'orders' AS entity, _raw_order_date AS text, order_purchase_date AS instant, _source_file
    FROM checked_orders
    UNION ALL
    SELECT 'returns', _raw_return_date, return_date, _source_file FROM checked_returns
)
WHERE text IS NOT NULL
GROUP BY ALL
