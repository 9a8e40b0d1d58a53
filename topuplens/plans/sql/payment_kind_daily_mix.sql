WITH k AS (
    SELECT date, success, fee,
           CASE WHEN NOT list_contains(json_keys(value), 'gateway_id') THEN 3
                WHEN NOT list_contains(json_keys(value), 'rateoperateid') THEN 2 ELSE 1 END AS kind
    FROM facts
)
SELECT date, kind, count(*) AS orders, count(*) FILTER (WHERE success) AS successes, CAST(sum(fee) AS BIGINT) AS fee
FROM k GROUP BY date, kind
