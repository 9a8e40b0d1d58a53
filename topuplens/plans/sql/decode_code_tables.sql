WITH f AS (
    SELECT f.*, json_extract_string(f.value, '$.sysId') AS sysId,
           json_extract_string(f.value, '$.channelCode') AS channelCode,
           json_extract_string(f.value, '$.srcChannel') AS srcChannel,
           json_extract_string(f.value, '$.idType') AS idType
    FROM facts f
), long AS (
    SELECT 'platform' AS dimension, sysId AS code FROM f
    UNION ALL SELECT 'channel', channelCode FROM f
    UNION ALL SELECT 'order_source', srcChannel FROM f
    UNION ALL SELECT 'institution', gateway_id FROM f
    UNION ALL SELECT 'user_type', idType FROM f
), dim AS (SELECT table_name, code, min(name) AS name FROM code_tables GROUP BY 1, 2)
SELECT l.dimension, coalesce(d.name, '未知') AS name, count(*) AS orders
FROM long l LEFT JOIN dim d ON d.table_name = l.dimension AND d.code = l.code
GROUP BY 1, 2
