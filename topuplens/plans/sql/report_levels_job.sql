SELECT CASE grouping(hour, minute, province) WHEN 7 THEN 'day' WHEN 3 THEN 'hour' WHEN 6 THEN 'province_day'
            WHEN 2 THEN 'province_hour' ELSE 'province_minute' END AS level,
       date, hour, minute, province, count(*) AS orders, count(*) FILTER (success) AS successes,
       count(*) FILTER (NOT success) AS failures, CAST(sum(fee) AS BIGINT) AS fee,
       count(DISTINCT phoneno) FILTER (success) AS phones
FROM facts
GROUP BY GROUPING SETS ((date), (date, hour), (date, province), (date, hour, province), (date, hour, minute, province))
