WITH t AS (
    SELECT date, province, count(*) AS orders,
           ((20 * count(*) FILTER (WHERE success) + count(*)) // (2 * count(*))) / 10 AS ratio
    FROM facts GROUP BY date, province
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY orders DESC, province COLLATE "binary") AS INTEGER) AS rank
    FROM t
)
SELECT date, rank, province, orders, ratio FROM r WHERE rank <= 10
