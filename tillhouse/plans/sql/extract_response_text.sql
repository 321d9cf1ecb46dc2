SELECT response_id, if(block IS NULL, response, coalesce(block ->> 'text', '')) AS answer,
       block IS NOT NULL AS has_text_block
FROM (
    SELECT response_id, response,
           CASE WHEN list_bool_and(list_transform(blocks, lambda b: json_type(b) = 'OBJECT'))
               THEN list_filter(blocks, lambda b: (b ->> 'type') = 'text')[1]
           END AS block
    FROM (
        SELECT DISTINCT response_id, response,
               json_extract(if(json_valid(response), response, NULL), '$[*]') AS blocks
        FROM model_responses
    )
)
