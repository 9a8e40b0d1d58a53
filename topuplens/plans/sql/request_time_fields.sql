WITH r AS (SELECT topic, "partition", "offset", json_extract_string(obj, '$.requestId') AS rid FROM records),
t AS (
    SELECT *, CASE WHEN regexp_full_match(substr(rid, 1, 17), '[0-9]{17}')
                   THEN try_strptime(substr(rid, 1, 17), '%Y%m%d%H%M%S%g') END AS ts
    FROM r WHERE rid IS NOT NULL
)
SELECT topic, "partition", "offset", ts IS NOT NULL AS valid, epoch_ms(ts) AS epoch_ms,
       CASE WHEN length(rid) >= 8 THEN substr(rid, 1, 4) || '-' || substr(rid, 5, 2) || '-' || substr(rid, 7, 2) END AS date,
       CASE WHEN length(rid) >= 10 THEN substr(rid, 9, 2) END AS hour,
       CASE WHEN length(rid) >= 12 THEN substr(rid, 11, 2) END AS minute
FROM t
