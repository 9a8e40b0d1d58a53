SELECT date, hour, json_extract_string(value, '$.bussinessRst') AS result_code, count(*) AS failures
FROM facts WHERE NOT success GROUP BY 1, 2, 3
