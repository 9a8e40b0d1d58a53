SELECT date, hour, count(*) AS orders, count(*) FILTER (WHERE success) AS successes
FROM facts GROUP BY date, hour
