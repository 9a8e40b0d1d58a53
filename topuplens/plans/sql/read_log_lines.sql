-- Every distinct record with its 26 log fields; a record that is not a JSON object is corrupt.
WITH recs AS (
    SELECT topic, "partition", "offset", any_value(value) AS value
    FROM topup_messages GROUP BY topic, "partition", "offset"
), objs AS (
    SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj FROM recs
)
SELECT topic, "partition", "offset", obj IS NULL AS corrupt,
       json_extract_string(obj, '$.bussinessRst') AS bussinessRst,
       json_extract_string(obj, '$.channelCode') AS channelCode,
       json_extract_string(obj, '$.chargefee') AS chargefee,
       json_extract_string(obj, '$.clientIp') AS clientIp,
       json_extract_string(obj, '$.endReqTime') AS endReqTime,
       json_extract_string(obj, '$.gateway_id') AS gateway_id,
       json_extract_string(obj, '$.idType') AS idType,
       json_extract_string(obj, '$.interFacRst') AS interFacRst,
       json_extract_string(obj, '$.logOutTime') AS logOutTime,
       json_extract_string(obj, '$.orderId') AS orderId,
       json_extract_string(obj, '$.payPhoneNo') AS payPhoneNo,
       json_extract_string(obj, '$.phoneno') AS phoneno,
       json_extract_string(obj, '$.prodCnt') AS prodCnt,
       json_extract_string(obj, '$.provinceCode') AS provinceCode,
       json_extract_string(obj, '$.rateoperateid') AS rateoperateid,
       json_extract_string(obj, '$.receiveNotifyTime') AS receiveNotifyTime,
       json_extract_string(obj, '$.requestId') AS requestId,
       json_extract_string(obj, '$.resultTime') AS resultTime,
       json_extract_string(obj, '$.retMsg') AS retMsg,
       json_extract_string(obj, '$.serverIp') AS serverIp,
       json_extract_string(obj, '$.serverPort') AS serverPort,
       json_extract_string(obj, '$.serviceName') AS serviceName,
       json_extract_string(obj, '$.shouldfee') AS shouldfee,
       json_extract_string(obj, '$.srcChannel') AS srcChannel,
       json_extract_string(obj, '$.startReqTime') AS startReqTime,
       json_extract_string(obj, '$.sysId') AS sysId
FROM objs
