SELECT topic, "partition", "offset", date, hour, minute, province, requested_fee AS fee, NOT success AS failed
FROM facts
