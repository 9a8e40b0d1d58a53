SELECT DISTINCT collection, doc_type, doc_key FROM doc_tokens
WHERE field = 'content' AND list_contains(tokens, '数') AND list_contains(tokens, '据')
