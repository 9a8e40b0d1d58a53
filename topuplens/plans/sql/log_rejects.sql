WITH r AS (
    SELECT topic, "partition", "offset", value, obj,
           json_extract_string(obj, '$.serviceName') AS service,
           json_extract_string(obj, '$.bussinessRst') AS rst,
           json_extract_string(obj, '$.requestId') AS rid,
           json_extract_string(obj, '$.chargefee') AS fee_text
    FROM records
), c AS (
    SELECT *,
           CASE
             WHEN obj IS NULL THEN 'bad_json'
             WHEN service IS NULL THEN 'no_service'
             WHEN service <> 'reChargeNotifyReq' THEN 'other'
             WHEN rst IS NULL THEN 'no_result'
             WHEN rid IS NULL OR NOT regexp_full_match(substr(rid, 1, 17), '[0-9]{17}') THEN 'bad_request_id'
             WHEN try_strptime(substr(rid, 1, 17), '%Y%m%d%H%M%S%g') IS NULL THEN 'bad_time'
             WHEN fee_text IS NULL OR NOT regexp_full_match(trim(fee_text, ' '), '[+-]?[0-9]+')
                  OR TRY_CAST(trim(fee_text, ' ') AS BIGINT) IS NULL THEN 'bad_fee'
           END AS reason
    FROM r
)
SELECT topic, "partition", "offset", reason, value AS raw FROM c WHERE reason IS NOT NULL AND reason <> 'other'
