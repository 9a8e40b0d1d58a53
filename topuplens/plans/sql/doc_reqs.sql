-- Distinct requests with their JSON bodies checked.  Used as the view `doc_reqs`.
SELECT req_id, seq, action, collection, doc_type, doc_key, body, upsert_body,
       CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS m,
       CASE WHEN json_valid(upsert_body) AND json_type(upsert_body) = 'OBJECT' THEN upsert_body END AS u
FROM (SELECT DISTINCT * FROM doc_requests)
