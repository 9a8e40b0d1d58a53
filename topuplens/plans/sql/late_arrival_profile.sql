WITH d AS (
    SELECT date, epoch_ms(arrival_time) - epoch_ms(event_time) AS delay FROM facts
)
SELECT date,
       CASE WHEN delay < 60000 THEN 'on_time' WHEN delay < 3600000 THEN '1m_1h'
            WHEN delay < 86400000 THEN '1h_1d' ELSE 'over_1d' END AS band,
       count(*) AS records
FROM d GROUP BY 1, 2
