WITH orders AS (
    SELECT phoneno, orderId, min(event_time) FILTER (success) AS t FROM all_facts
    WHERE phoneno IS NOT NULL AND orderId IS NOT NULL GROUP BY ALL
), near AS (
    SELECT phoneno, t, t - lag(t) OVER (PARTITION BY phoneno ORDER BY t) <= INTERVAL 1 HOUR AS again,
           count(*) OVER (PARTITION BY phoneno ORDER BY t RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS within
    FROM orders WHERE t IS NOT NULL
)
SELECT phoneno, count(*) AS topups, count(*) FILTER (again) AS repeats, max(within) AS peak,
       (SELECT count(*) FROM orders o WHERE o.phoneno = n.phoneno AND o.t IS NULL) AS failed
FROM near n GROUP BY phoneno HAVING count(*) FILTER (again) > 0
