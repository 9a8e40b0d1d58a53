SELECT DISTINCT collection, doc_type, doc_key FROM doc_tokens
WHERE field = 'content' AND len(list_filter(tokens, lambda t: regexp_full_match(t, 'luc.ne.*'))) > 0
