WITH r AS (
    SELECT date, province, regexp_replace(retMsg, '^\s+|\s+$', '', 'g') AS reason, count(*) AS failures
    FROM facts WHERE NOT success GROUP BY 1, 2, 3
)
SELECT date, province, reason, failures,
       CAST(dense_rank() OVER (PARTITION BY date, province ORDER BY failures DESC, reason COLLATE "binary" ASC NULLS LAST) AS INTEGER) AS rank
FROM r
