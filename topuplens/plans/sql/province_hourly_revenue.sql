SELECT date, hour, province, CAST(sum(fee) AS BIGINT) AS fee, count(*) AS successes
FROM facts WHERE success GROUP BY date, hour, province
