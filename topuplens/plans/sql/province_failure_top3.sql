WITH t AS (
    SELECT date, province, count(*) FILTER (WHERE NOT success) AS failures,
           ((200 * count(*) FILTER (WHERE NOT success) + count(*)) // (2 * count(*))) / 100 AS ratio
    FROM facts GROUP BY date, province
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY failures DESC, province COLLATE "binary") AS INTEGER) AS rank
    FROM t
)
SELECT date, rank, province, failures, ratio FROM r WHERE rank <= 3
