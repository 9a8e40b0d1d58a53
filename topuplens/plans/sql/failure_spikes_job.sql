WITH hours AS (
    SELECT date, hour, province, date_trunc('hour', event_time) AS start, count(*) AS n, count(*) FILTER (NOT success) AS f
    FROM facts GROUP BY ALL
), pairs AS (
    SELECT h.date, h.hour, h.province, h.n, h.f, CAST(sum(b.n) AS BIGINT) AS m, CAST(sum(b.f) AS BIGINT) AS g
    FROM hours h JOIN hours b ON b.province = h.province AND b.start < h.start AND b.start >= h.start - INTERVAL 168 HOUR
    GROUP BY ALL
), scored AS (
    SELECT *, (f / n - g / m) / sqrt((f + g) / (n + m) * (1 - (f + g) / (n + m)) * (1 / n + 1 / m)) AS score
    FROM pairs WHERE f + g > 0 AND f + g < n + m
)
SELECT date, hour, province, n AS orders, f AS failures, m AS usual_orders, g AS usual_failures, score FROM scored WHERE score > 3
