SELECT date, province, count(*) AS orders, count(*) FILTER (WHERE NOT success) AS failures,
       ((200 * count(*) FILTER (WHERE NOT success) + count(*)) // (2 * count(*))) / 100 AS ratio
FROM facts GROUP BY date, province
