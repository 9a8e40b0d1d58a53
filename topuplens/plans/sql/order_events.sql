-- Log lines of order_messages that name an order, a service, a result and a real request time.
WITH recs AS (
    SELECT topic, "partition", "offset", any_value(value) AS value FROM order_messages GROUP BY ALL
), fields AS (
    SELECT topic, "partition", "offset",
           json_extract_string(obj, '$.orderId') AS orderId, json_extract_string(obj, '$.serviceName') AS service,
           json_extract_string(obj, '$.bussinessRst') AS rst, json_extract_string(obj, '$.requestId') AS rid,
           trim(json_extract_string(obj, '$.chargefee'), ' ') AS fee_text,
           json_extract_string(obj, '$.provinceCode') AS code
    FROM (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj FROM recs)
)
SELECT *, CASE WHEN regexp_full_match(substr(rid, 1, 17), '[0-9]{17}')
               THEN try_strptime(substr(rid, 1, 17), '%Y%m%d%H%M%S%g') END AS event_time,
       CASE WHEN regexp_full_match(fee_text, '[+-]?[0-9]+') THEN TRY_CAST(fee_text AS BIGINT) END AS fee
FROM fields WHERE orderId IS NOT NULL AND service IS NOT NULL AND rst IS NOT NULL AND event_time IS NOT NULL
