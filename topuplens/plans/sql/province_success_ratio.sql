SELECT date, province, count(*) AS orders, count(*) FILTER (WHERE success) AS successes,
       ((20 * count(*) FILTER (WHERE success) + count(*)) // (2 * count(*))) / 10 AS ratio
FROM facts GROUP BY date, province
