SELECT topic, "partition", "offset", event_time, date, hour, minute, province, success,
       requested_fee, fee, latency_ms
FROM facts
