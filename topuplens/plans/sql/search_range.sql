SELECT DISTINCT collection, doc_type, doc_key FROM doc_tokens
WHERE field = 'title' AND len(list_filter(tokens, lambda t: t >= '学习' AND t <= '方法')) > 0
