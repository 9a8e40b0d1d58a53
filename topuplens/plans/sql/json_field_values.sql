SELECT topic, "partition", "offset",
       json_extract_string(obj, '$.orderId') AS orderId,
       json_extract_string(obj, '$.phoneno') AS phoneno,
       json_extract_string(obj, '$.gateway_id') AS gateway_id
FROM records
