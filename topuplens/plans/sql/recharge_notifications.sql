SELECT topic, "partition", "offset", value FROM records
WHERE json_extract_string(obj, '$.serviceName') = 'reChargeNotifyReq'
