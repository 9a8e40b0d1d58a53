-- Every word search against every document (a pairing fine for a small check).
WITH asked AS (
    SELECT search_id, kind, fields, list_distinct(CASE kind
        WHEN 'text' THEN regexp_extract_all(lower(array_to_string(terms, ' ')), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+')
        WHEN 'term' THEN terms[1:1] ELSE terms END) AS asked
    FROM search_requests WHERE kind IN ('text', 'term', 'all_terms')
), texts AS (
    SELECT search_id, collection, doc_type, doc_key, any_value(kind) AS kind, any_value(asked) AS asked,
           flatten(list(tokens)) AS tokens, bool_or(list_has_all(tokens, asked)) AS in_one_field
    FROM asked JOIN doc_tokens ON list_contains(fields, field) GROUP BY ALL
), hits AS (
    SELECT * EXCLUDE (t), t.t AS token, len(list_filter(tokens, lambda x: x = t.t)) AS c
    FROM texts, unnest(asked) AS t(t) WHERE list_contains(tokens, t.t)
), weighted AS (
    SELECT *, sqrt(c) * pow(1 + ln((SELECT count(*) FROM docs) / (count(*) OVER (PARTITION BY search_id, token) + 1)), 2)
              / sqrt(len(tokens)) AS weight
    FROM hits
), scored AS (
    SELECT search_id, collection, doc_type, doc_key, round(count(*) / len(any_value(asked)) * sum(weight), 6) AS score
    FROM weighted WHERE kind <> 'all_terms' OR in_one_field GROUP BY ALL
)
SELECT search_id, CAST(row_number() OVER (PARTITION BY search_id ORDER BY score DESC, collection, doc_type, doc_key) AS INTEGER) AS rank,
       collection, doc_type, doc_key, score
FROM scored QUALIFY rank <= 10
