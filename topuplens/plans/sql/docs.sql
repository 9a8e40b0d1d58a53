-- One row per stored document key.  Used as the view `docs`.
SELECT DISTINCT collection, doc_type, doc_key, id, title, content, version FROM doc_store
