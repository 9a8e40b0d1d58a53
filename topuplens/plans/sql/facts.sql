-- Facts of topup_messages in DuckDB: one row per distinct (topic, partition, offset)
-- whose value is a JSON object naming serviceName 'reChargeNotifyReq', with a
-- non-null bussinessRst, a requestId starting with 17 digits that name a real time,
-- and an integer chargefee after trimming spaces.  Used as the view `facts`.
WITH recs AS (
    SELECT topic, "partition", "offset", any_value(value) AS value, any_value(arrival_time) AS arrival_time
    FROM topup_messages
    GROUP BY topic, "partition", "offset"
), objs AS (
    SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj
    FROM recs
), fields AS (
    SELECT topic, "partition", "offset", arrival_time, value,
           json_extract_string(obj, '$.serviceName') AS service,
           json_extract_string(obj, '$.bussinessRst') AS rst,
           json_extract_string(obj, '$.requestId') AS rid,
           json_extract_string(obj, '$.receiveNotifyTime') AS rnt,
           json_extract_string(obj, '$.chargefee') AS fee_text,
           json_extract_string(obj, '$.provinceCode') AS code,
           json_extract_string(obj, '$.phoneno') AS phoneno,
           json_extract_string(obj, '$.orderId') AS orderId,
           json_extract_string(obj, '$.gateway_id') AS gateway_id,
           json_extract_string(obj, '$.retMsg') AS retMsg,
           obj
    FROM objs
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(substr(rid, 1, 17), '[0-9]{17}')
                THEN try_strptime(substr(rid, 1, 17), '%Y%m%d%H%M%S%g') END AS event_time,
           CASE WHEN regexp_full_match(substr(rnt, 1, 17), '[0-9]{17}')
                THEN try_strptime(substr(rnt, 1, 17), '%Y%m%d%H%M%S%g') END AS notify_time,
           CASE WHEN regexp_full_match(trim(fee_text, ' '), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(fee_text, ' ') AS BIGINT) END AS amount
    FROM fields
)
SELECT t.topic, t."partition", t."offset", t.arrival_time, t.obj AS value,
       t.event_time,
       strftime(t.event_time, '%Y-%m-%d') AS date,
       strftime(t.event_time, '%H') AS hour,
       strftime(t.event_time, '%M') AS minute,
       coalesce(p.name, '未知') AS province,
       t.rst = '0000' AS success,
       t.amount AS requested_fee,
       CASE WHEN t.rst = '0000' THEN t.amount ELSE 0 END AS fee,
       CASE WHEN t.rst = '0000'
            THEN epoch_ms(t.notify_time) - epoch_ms(t.event_time) ELSE 0 END AS latency_ms,
       t.phoneno, t.orderId, t.gateway_id, t.retMsg
FROM typed t
LEFT JOIN province_codes p ON p.code = t.code
WHERE t.obj IS NOT NULL AND t.service = 'reChargeNotifyReq' AND t.rst IS NOT NULL
  AND t.event_time IS NOT NULL AND t.amount IS NOT NULL
