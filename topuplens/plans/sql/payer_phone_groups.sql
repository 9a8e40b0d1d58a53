WITH RECURSIVE pairs AS (
    SELECT DISTINCT json_extract_string(value, '$.payPhoneNo') AS a, phoneno AS b FROM all_facts
    WHERE success AND json_extract_string(value, '$.payPhoneNo') <> phoneno
), links AS MATERIALIZED (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs
), reach AS (
    SELECT a AS phone, a AS other FROM links
    UNION SELECT phone, b FROM reach JOIN links ON a = other
)
SELECT phone, min(other) AS group_id, count(DISTINCT other) AS phones FROM reach GROUP BY phone
