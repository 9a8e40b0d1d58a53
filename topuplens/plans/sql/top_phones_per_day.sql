WITH p AS (
    SELECT date, phoneno, count(*) AS orders, CAST(sum(fee) AS BIGINT) AS fee
    FROM facts WHERE success AND phoneno IS NOT NULL GROUP BY date, phoneno
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY orders DESC, fee DESC, phoneno COLLATE "binary") AS INTEGER) AS rank FROM p
)
SELECT date, rank, phoneno, orders, fee FROM r WHERE rank <= 10
