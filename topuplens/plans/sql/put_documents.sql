WITH p AS (
    SELECT collection, doc_type, doc_key, arg_max(m, seq) AS m
    FROM doc_reqs WHERE action = 'index' AND m IS NOT NULL GROUP BY 1, 2, 3
)
SELECT coalesce(d.collection, p.collection) AS collection, coalesce(d.doc_type, p.doc_type) AS doc_type,
       coalesce(d.doc_key, p.doc_key) AS doc_key,
       CASE WHEN p.m IS NOT NULL THEN json_extract_string(p.m, '$.id') ELSE d.id END AS id,
       CASE WHEN p.m IS NOT NULL THEN json_extract_string(p.m, '$.title') ELSE d.title END AS title,
       CASE WHEN p.m IS NOT NULL THEN json_extract_string(p.m, '$.content') ELSE d.content END AS content,
       CASE WHEN p.m IS NOT NULL THEN coalesce(d.version + 1, 1) ELSE d.version END AS version,
       d.version IS NULL AS created
FROM docs d FULL OUTER JOIN p ON d.collection = p.collection AND d.doc_type = p.doc_type AND d.doc_key = p.doc_key
