SELECT field, token, count(DISTINCT (collection, doc_type, doc_key)) AS documents, count(*) AS occurrences
FROM (
    SELECT collection, doc_type, doc_key, field,
           unnest(regexp_extract_all(lower(text), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+')) AS token
    FROM (
        SELECT collection, doc_type, doc_key, 'title' AS field, title AS text FROM applied_store
        UNION ALL SELECT collection, doc_type, doc_key, 'content', content FROM applied_store
    ) WHERE text IS NOT NULL
) GROUP BY field, token
