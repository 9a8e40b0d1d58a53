WITH d AS (
    SELECT date, count(*) AS orders, count(*) FILTER (WHERE success) AS successes,
           CAST(sum(fee) AS BIGINT) AS fee,
           CAST(trunc(sum(latency_ms) FILTER (WHERE success) / 1000) AS BIGINT) AS difftime
    FROM facts GROUP BY date
), h AS (
    SELECT date, hour, count(*) AS orders, count(*) FILTER (WHERE success) AS successes
    FROM facts GROUP BY date, hour
)
SELECT 'one+' || date AS key, 'difftime' AS field, difftime AS value FROM d
UNION ALL SELECT 'one+' || date, 'fee', fee FROM d
UNION ALL SELECT 'one+' || date, 'successnum', successes FROM d
UNION ALL SELECT 'one+' || date, 'sum', orders FROM d
UNION ALL SELECT 'two+' || date, hour || 'successnum', successes FROM h
UNION ALL SELECT 'two+' || date, hour || 'sum', orders FROM h
