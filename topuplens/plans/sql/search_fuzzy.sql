-- DuckDB counts edits in bytes, so each non-ASCII character becomes one placeholder byte.
SELECT DISTINCT collection, doc_type, doc_key FROM doc_tokens
WHERE field = 'title'
  AND len(list_filter(tokens, lambda t: levenshtein(regexp_replace(t, '[^\x00-\x7F]', '#', 'g'), 'lucene') <= 1)) > 0
