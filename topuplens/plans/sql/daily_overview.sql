SELECT date, count(*) AS orders, count(*) FILTER (WHERE success) AS successes,
       CAST(sum(fee) AS BIGINT) AS fee,
       CAST(sum(latency_ms) FILTER (WHERE success) AS BIGINT) AS latency_ms,
       CAST(trunc(sum(latency_ms) FILTER (WHERE success) / 1000) AS BIGINT) AS difftime,
       ((200 * count(*) FILTER (WHERE success) + count(*)) // (2 * count(*))) / 100 AS success_rate,
       CAST(sum(latency_ms) FILTER (WHERE success) AS DOUBLE)
           / nullif(count(latency_ms) FILTER (WHERE success), 0) AS mean_latency_ms
FROM facts GROUP BY date
