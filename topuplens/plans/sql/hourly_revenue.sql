SELECT date, hour, count(*) AS successes, CAST(sum(fee) AS BIGINT) AS fee
FROM facts WHERE success GROUP BY date, hour
