SELECT date, hour, province, count(*) FILTER (in_time) AS orders, count(*) FILTER (in_time AND success) AS successes,
       count(*) FILTER (in_time AND NOT success) AS failures, CAST(coalesce(sum(fee) FILTER (in_time), 0) AS BIGINT) AS fee,
       count(*) FILTER (NOT in_time) AS late
FROM (SELECT *, arrival_time <= date_trunc('hour', event_time) + INTERVAL 2 HOUR AS in_time FROM facts)
GROUP BY date, hour, province
