SELECT DISTINCT collection, doc_type, doc_key FROM doc_tokens
WHERE field = 'content' AND contains(' ' || array_to_string(tokens, ' '), ' open sou')
