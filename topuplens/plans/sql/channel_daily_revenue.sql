WITH ch AS (SELECT code, min(name) AS name FROM code_tables WHERE table_name = 'channel' GROUP BY code)
SELECT f.date, coalesce(ch.name, '未知') AS channel, count(*) AS orders,
       count(*) FILTER (WHERE f.success) AS successes, CAST(sum(f.fee) AS BIGINT) AS fee
FROM facts f LEFT JOIN ch ON ch.code = json_extract_string(f.value, '$.channelCode')
GROUP BY 1, 2
