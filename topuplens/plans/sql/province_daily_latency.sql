SELECT date, province, count(*) AS successes, count(latency_ms) AS timed,
       CAST(sum(latency_ms) AS BIGINT) AS latency_ms,
       CAST(sum(latency_ms) AS DOUBLE) / nullif(count(latency_ms), 0) AS mean_latency_ms
FROM facts WHERE success GROUP BY date, province
