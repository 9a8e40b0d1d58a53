SELECT orderId, min(event_time) AS started, max(event_time) AS last_time,
       arg_max(service, (event_time, topic, "partition", "offset")) AS last_service,
       arg_max(rst, (event_time, topic, "partition", "offset")) = '0000' AS last_ok,
       bool_or(service = 'payNotifyReq' AND rst = '0000') AS paid,
       bool_or(service = 'reChargeNotifyReq' AND rst = '0000') AS topped_up,
       bool_or(service = 'refundNotifyReq' AND rst = '0000') AS refunded
FROM order_events GROUP BY orderId
