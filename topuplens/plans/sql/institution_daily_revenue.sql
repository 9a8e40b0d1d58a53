SELECT date, coalesce(gateway_id, '未知') AS institution, count(*) AS successes, CAST(sum(fee) AS BIGINT) AS fee
FROM facts WHERE success GROUP BY date, coalesce(gateway_id, '未知')
