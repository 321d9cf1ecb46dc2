SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, doc_id)::INT AS rank,
       doc_id, distance
FROM (
    SELECT query_id, doc_id, list_sum(list_transform(
        list_zip(q.embedding, d.embedding), lambda pair: (pair[1]::DOUBLE - pair[2]::DOUBLE) ** 2
    )) AS distance
    FROM query_vectors q, doc_vectors d
    WHERE len(q.embedding) = 384 AND len(list_filter(q.embedding, lambda x: isfinite(x))) = 384
      AND len(d.embedding) = 384 AND len(list_filter(d.embedding, lambda x: isfinite(x))) = 384
)
QUALIFY rank <= 5
