WITH s AS (SELECT province, epoch_ms(event_time) AS t FROM facts WHERE success),
g AS (SELECT province, t - lag(t) OVER (PARTITION BY province ORDER BY t) AS gap FROM s)
SELECT province, CAST(max(gap) AS BIGINT) AS gap_ms FROM g GROUP BY province
