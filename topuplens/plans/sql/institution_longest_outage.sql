WITH marked AS (
    SELECT coalesce(gateway_id, '未知') AS institution, event_time, success,
           sum(success::INT) OVER (PARTITION BY coalesce(gateway_id, '未知') ORDER BY event_time, topic, "partition", "offset") AS run
    FROM facts
), runs AS (
    SELECT institution, run, count(*) AS failures, min(event_time) AS first_failure, max(event_time) AS last_failure
    FROM marked WHERE NOT success GROUP BY institution, run
)
SELECT institution, failures, first_failure, last_failure FROM runs
QUALIFY row_number() OVER (PARTITION BY institution ORDER BY failures DESC, run) = 1
