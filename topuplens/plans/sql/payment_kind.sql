SELECT topic, "partition", "offset",
       CASE WHEN NOT list_contains(json_keys(obj), 'gateway_id') THEN 3
            WHEN NOT list_contains(json_keys(obj), 'rateoperateid') THEN 2 ELSE 1 END AS kind
FROM records WHERE obj IS NOT NULL
