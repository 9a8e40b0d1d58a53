WITH paid AS (
    SELECT orderId, arg_min({'day': strftime(event_time, '%Y-%m-%d'), 'code': code, 'fee': fee},
                            (event_time, topic, "partition", "offset")) AS payment
    FROM order_events WHERE service = 'payNotifyReq' AND rst = '0000' GROUP BY orderId
), settled AS (
    SELECT payment, EXISTS (FROM order_events e WHERE e.orderId = p.orderId AND service = 'reChargeNotifyReq' AND rst = '0000') AS topped,
           EXISTS (FROM order_events e WHERE e.orderId = p.orderId AND service = 'refundNotifyReq' AND rst = '0000') AS refund
    FROM paid p
)
SELECT payment.day AS date, coalesce(name, '未知') AS province, count(*) AS paid, count(*) FILTER (topped AND NOT refund) AS topped_up,
       count(*) FILTER (refund AND NOT topped) AS refunded, count(*) FILTER (topped AND refund) AS both,
       count(*) FILTER (NOT topped AND NOT refund) AS neither,
       CAST(coalesce(sum(payment.fee) FILTER (NOT topped AND NOT refund), 0) AS BIGINT) AS owed_fee
FROM settled LEFT JOIN province_codes ON code = payment.code GROUP BY 1, 2
