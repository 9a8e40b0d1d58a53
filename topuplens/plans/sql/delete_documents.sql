WITH k AS (SELECT DISTINCT collection, doc_type, doc_key FROM doc_reqs WHERE action = 'delete')
SELECT k.collection, k.doc_type, k.doc_key, d.version IS NOT NULL AS found
FROM k LEFT JOIN docs d USING (collection, doc_type, doc_key)
