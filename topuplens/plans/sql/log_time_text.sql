WITH r AS (SELECT topic, "partition", "offset", json_extract_string(obj, '$.requestId') AS rid FROM records),
t AS (
    SELECT *, CASE WHEN regexp_full_match(substr(rid, 1, 17), '[0-9]{17}')
                   THEN try_strptime(substr(rid, 1, 17), '%Y%m%d%H%M%S%g') END AS ts
    FROM r WHERE rid IS NOT NULL
)
SELECT topic, "partition", "offset", epoch_ms(ts) AS epoch_ms, strftime(ts, '%Y-%m-%d %H:%M:%S') AS text
FROM t WHERE ts IS NOT NULL
