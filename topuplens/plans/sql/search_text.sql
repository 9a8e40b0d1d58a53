SELECT DISTINCT collection, doc_type, doc_key FROM doc_tokens
WHERE field IN ('title', 'content')
  AND len(list_intersect(tokens, regexp_extract_all(lower('源码 Spark'), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+'))) > 0
