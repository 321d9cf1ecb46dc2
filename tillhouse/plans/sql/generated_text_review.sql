SELECT response_id, task,
       coalesce(len(list_filter(list_distinct(prompt_facts), lambda fact: NOT contains(
           folded, translate(fact, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
       ))), 0)::INT AS missing_fact_count,
       regexp_matches(folded, '(^|[^a-z])(null|parse failure|schema|boolean)($|[^a-z])')
           AS uses_jargon,
       folded <> '' AND missing_fact_count = 0
           AND NOT (uses_jargon AND task IS NOT DISTINCT FROM 'dq_explanation') AS passed
FROM (SELECT DISTINCT response_id, task, prompt_facts FROM model_responses)
JOIN (
    SELECT response_id, translate(
        coalesce(answer, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS folded
    FROM extract_response_text
) USING (response_id)
