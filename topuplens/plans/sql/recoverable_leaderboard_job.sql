WITH t AS (
    SELECT f.date, f.province, count(*) AS orders,
           ((20 * count(*) FILTER (WHERE f.success) + count(*)) // (2 * count(*))) / 10 AS ratio
    FROM facts f LEFT JOIN ledger l ON l.topic = f.topic AND l."partition" = f."partition"
    WHERE f."offset" >= coalesce(l.next_offset, 0)
    GROUP BY f.date, f.province
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY orders DESC, province) AS INTEGER) AS rank FROM t
)
SELECT date, rank, province, orders, ratio FROM r WHERE rank <= 10
