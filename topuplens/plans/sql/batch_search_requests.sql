-- Every stored search against every document field (a pairing fine for a small check).
WITH q AS (
    SELECT search_id, kind, unnest(fields) AS field, terms, terms[1] AS t1, lo, hi,
           include_lo, include_hi, coalesce(max_edits, 0) AS k
    FROM search_requests
), qt AS (
    SELECT *,
           regexp_extract_all(lower(array_to_string(terms, ' ')), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+') AS text_tokens,
           regexp_extract_all(lower(t1), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+') AS phrase_tokens,
           '^' || regexp_replace(regexp_replace(regexp_replace(t1, '([\\.\[\]\(\)\{\}\+\^\$\|])', '\\\1', 'g'),
                 '\*', '.*', 'g'), '\?', '.', 'g') || '$' AS rx
    FROM q
)
SELECT DISTINCT q.search_id, d.collection, d.doc_type, d.doc_key
FROM qt q JOIN doc_tokens d ON d.field = q.field
WHERE CASE q.kind
    WHEN 'text' THEN len(list_intersect(d.tokens, q.text_tokens)) > 0
    WHEN 'term' THEN list_contains(d.tokens, q.t1)
    WHEN 'all_terms' THEN len(q.terms) > 0 AND len(list_filter(q.terms, lambda x: NOT list_contains(d.tokens, x))) = 0
    WHEN 'wildcard' THEN len(list_filter(d.tokens, lambda t: regexp_matches(t, q.rx))) > 0
    WHEN 'fuzzy' THEN len(list_filter(d.tokens, lambda t: levenshtein(regexp_replace(t, '[^\x00-\x7F]', '#', 'g'),
                                                                 regexp_replace(q.t1, '[^\x00-\x7F]', '#', 'g')) <= q.k)) > 0
    WHEN 'phrase_prefix' THEN len(q.phrase_tokens) > 0
         AND contains(' ' || array_to_string(d.tokens, ' '), ' ' || array_to_string(q.phrase_tokens, ' '))
    WHEN 'range' THEN len(list_filter(d.tokens, lambda t:
         (q.lo IS NULL OR (CASE WHEN q.include_lo THEN t >= q.lo ELSE t > q.lo END))
         AND (q.hi IS NULL OR (CASE WHEN q.include_hi THEN t <= q.hi ELSE t < q.hi END)))) > 0
    ELSE FALSE END
