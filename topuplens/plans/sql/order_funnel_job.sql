-- One row per order and step, with the time at which the order passed it.
WITH steps(step, place) AS (
    VALUES ('makeNewOrder', 1), ('sendPayReq', 2), ('payNotifyReq', 3), ('sendRechargeReq', 4), ('reChargeNotifyReq', 5)
), events AS (
    SELECT * FROM order_events JOIN steps ON service = step
), orders AS (
    SELECT orderId, arg_min({'day': strftime(event_time, '%Y-%m-%d'), 'code': code},
                            (event_time, topic, "partition", "offset")) AS first
    FROM events GROUP BY orderId
), passes AS (
    SELECT orderId, place, min(epoch_ms(event_time)) AS at FROM events WHERE rst = '0000' GROUP BY ALL
)
SELECT o.first.day AS date, coalesce(name, '未知') AS province, s.step, count(*) AS orders, count(p.at) AS passed,
       count(*) FILTER (p.at IS NOT NULL AND s.place = (SELECT max(place) FROM passes l WHERE l.orderId = o.orderId)) AS ended,
       count(p.at - b.at) AS timed, CAST(coalesce(sum(p.at - b.at), 0) AS BIGINT) AS wait_ms
FROM orders o CROSS JOIN steps s
LEFT JOIN passes p ON p.orderId = o.orderId AND p.place = s.place
LEFT JOIN passes b ON b.orderId = o.orderId AND b.place = s.place - 1
LEFT JOIN province_codes ON province_codes.code = o.first.code
GROUP BY 1, 2, 3
