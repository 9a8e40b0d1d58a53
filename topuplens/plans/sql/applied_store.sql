-- Sequential replay of all document requests stated with windows: existence before each request
-- is the last deciding request before it (else whether the key is stored); each field
-- ends with the last request that set it; the version counts changes since the last creation.
WITH r AS (
    SELECT q.*, d.version IS NOT NULL AS stored
    FROM doc_reqs q LEFT JOIN docs d USING (collection, doc_type, doc_key)
    WHERE TRUE
), x AS (
    SELECT *,
           coalesce(last_value(CASE WHEN action = 'index' AND m IS NOT NULL THEN TRUE
                                    WHEN action = 'delete' THEN FALSE
                                    WHEN action = 'upsert' AND u IS NOT NULL THEN TRUE END IGNORE NULLS)
                    OVER (PARTITION BY collection, doc_type, doc_key ORDER BY seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), stored) AS existed
    FROM r
), k AS (
    SELECT *,
           CASE WHEN action = 'index' AND m IS NOT NULL AND NOT existed THEN 'create'
                WHEN action = 'upsert' AND NOT existed AND u IS NOT NULL THEN 'create'
                WHEN action = 'index' AND m IS NOT NULL THEN 'replace'
                WHEN action IN ('update', 'upsert') AND existed AND m IS NOT NULL THEN 'patch'
                WHEN action = 'delete' AND existed THEN 'delete' END AS kind,
           CASE WHEN action = 'upsert' AND NOT existed THEN u ELSE m END AS src
    FROM x
), ev AS (SELECT * FROM k WHERE kind IS NOT NULL),
last_reset AS (
    SELECT collection, doc_type, doc_key, arg_max(kind, seq) AS reset_kind, max(seq) AS reset_seq
    FROM ev WHERE kind IN ('create', 'delete') GROUP BY 1, 2, 3
), fin AS (
    SELECT e.collection, e.doc_type, e.doc_key,
           any_value(l.reset_kind) AS reset_kind,
           count(*) FILTER (WHERE e.kind IN ('replace', 'patch') AND e.seq > coalesce(l.reset_seq, -1)) AS changes,
           (arg_max(struct_pack(v := json_extract_string(e.src, '$.id')), e.seq) FILTER (WHERE e.kind IN ('create', 'replace')
               OR (e.kind = 'patch' AND list_contains(json_keys(e.src), 'id')))).v AS v_id,
           count(*) FILTER (WHERE e.kind IN ('create', 'replace')
               OR (e.kind = 'patch' AND list_contains(json_keys(e.src), 'id'))) > 0 AS s_id,
           (arg_max(struct_pack(v := json_extract_string(e.src, '$.title')), e.seq) FILTER (WHERE e.kind IN ('create', 'replace')
               OR (e.kind = 'patch' AND list_contains(json_keys(e.src), 'title')))).v AS v_title,
           count(*) FILTER (WHERE e.kind IN ('create', 'replace')
               OR (e.kind = 'patch' AND list_contains(json_keys(e.src), 'title'))) > 0 AS s_title,
           (arg_max(struct_pack(v := json_extract_string(e.src, '$.content')), e.seq) FILTER (WHERE e.kind IN ('create', 'replace')
               OR (e.kind = 'patch' AND list_contains(json_keys(e.src), 'content')))).v AS v_content,
           count(*) FILTER (WHERE e.kind IN ('create', 'replace')
               OR (e.kind = 'patch' AND list_contains(json_keys(e.src), 'content'))) > 0 AS s_content
    FROM ev e LEFT JOIN last_reset l USING (collection, doc_type, doc_key)
    GROUP BY 1, 2, 3
), out AS (
    SELECT coalesce(d.collection, f.collection) AS collection, coalesce(d.doc_type, f.doc_type) AS doc_type,
           coalesce(d.doc_key, f.doc_key) AS doc_key,
           CASE WHEN f.s_id THEN f.v_id ELSE d.id END AS id,
           CASE WHEN f.s_title THEN f.v_title ELSE d.title END AS title,
           CASE WHEN f.s_content THEN f.v_content ELSE d.content END AS content,
           CASE WHEN f.reset_kind = 'create' THEN 1 ELSE d.version END + coalesce(f.changes, 0) AS version,
           d.version IS NULL AS created,
           coalesce(f.reset_kind, 'stored') AS state
    FROM docs d FULL OUTER JOIN fin f USING (collection, doc_type, doc_key)
)
SELECT collection, doc_type, doc_key, id, title, content, version FROM out WHERE state <> 'delete'
