-- Search tokens per stored document and non-null field.  Used as the view `doc_tokens`.
SELECT collection, doc_type, doc_key, field,
       regexp_extract_all(lower(text), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+') AS tokens
FROM (
    SELECT collection, doc_type, doc_key, 'title' AS field, title AS text FROM docs
    UNION ALL
    SELECT collection, doc_type, doc_key, 'content', content FROM docs
) WHERE text IS NOT NULL
