SELECT collection, doc_type, doc_key, field, tokens FROM doc_tokens
