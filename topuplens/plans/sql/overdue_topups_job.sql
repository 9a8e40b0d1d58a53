WITH orders AS (
    SELECT orderId, min(event_time) FILTER (service = 'payNotifyReq' AND rst = '0000') AS paid_at,
           arg_min(coalesce(fee::VARCHAR, 'none'), (event_time, topic, "partition", "offset"))
               FILTER (service = 'payNotifyReq' AND rst = '0000') AS fee,
           min(event_time) FILTER (service = 'reChargeNotifyReq' AND rst = '0000') AS topped_up_at,
           min(event_time) FILTER (service = 'refundNotifyReq' AND rst = '0000') AS refunded_at
    FROM order_events GROUP BY orderId
)
SELECT orderId, paid_at, TRY_CAST(fee AS BIGINT) AS fee, topped_up_at, refunded_at FROM orders
WHERE coalesce(topped_up_at > paid_at + INTERVAL 10 MINUTE, true)
  AND (SELECT max(event_time) FROM order_events) > paid_at + INTERVAL 10 MINUTE
