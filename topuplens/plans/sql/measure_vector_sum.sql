SELECT date, province,
       CASE WHEN count(latency_ms) = count(*)
            THEN [count(*), count(*) FILTER (WHERE success), sum(fee), sum(latency_ms)]::BIGINT[]
            ELSE [count(*), count(*) FILTER (WHERE success), sum(fee)]::BIGINT[] END AS sums
FROM facts GROUP BY date, province
