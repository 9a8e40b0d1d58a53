SELECT date, hour, province, count(*) AS failures
FROM facts WHERE NOT success GROUP BY date, hour, province
