-- Distinct bus records with `obj`, the value when it is a JSON object.  Used as the view `records`.
WITH recs AS (
    SELECT topic, "partition", "offset", any_value(value) AS value
    FROM topup_messages GROUP BY topic, "partition", "offset"
)
SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj FROM recs
