WITH known AS (
    FROM all_facts WHERE phoneno IS NOT NULL AND orderId IS NOT NULL
), orders AS (
    SELECT phoneno, orderId, arg_min({'t': event_time, 'day': date, 'province': province, 'fee': requested_fee},
                                     (event_time, province, requested_fee)) AS f
    FROM known GROUP BY phoneno, orderId HAVING NOT bool_or(success)
), judged AS (
    SELECT f, EXISTS (FROM known k WHERE k.phoneno = o.phoneno AND k.success
                      AND k.event_time BETWEEN o.f.t AND o.f.t + INTERVAL 24 HOUR) AS recovered
    FROM orders o
)
SELECT f.day AS date, f.province AS province, count(*) AS failed, count(*) FILTER (recovered) AS recovered,
       count(*) FILTER (NOT recovered) AS lost, CAST(coalesce(sum(f.fee) FILTER (NOT recovered), 0) AS BIGINT) AS lost_fee
FROM judged GROUP BY 1, 2
