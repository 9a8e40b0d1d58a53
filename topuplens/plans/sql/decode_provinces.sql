SELECT province, count(*) AS orders FROM facts GROUP BY province
