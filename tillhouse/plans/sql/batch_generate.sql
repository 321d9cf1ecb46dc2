SELECT doc_id, if(failed, 'LLM call failed: prompt refused', sha256(text)) AS completion, failed
FROM (SELECT *, coalesce(length(text) > 10000, true) AS failed FROM documents)
