WITH s AS (SELECT epoch_ms(event_time) AS t FROM facts WHERE success),
g AS (SELECT t - lag(t) OVER (ORDER BY t) AS gap FROM s)
SELECT CAST(max(gap) AS BIGINT) AS gap_ms FROM g
