WITH r AS (
    SELECT strftime(event_time, '%Y-%m') AS month, topic, "partition", "offset", fee, event_time,
           CAST(row_number() OVER (PARTITION BY strftime(event_time, '%Y-%m')
                ORDER BY fee DESC, event_time DESC, topic COLLATE "binary" DESC, "partition" DESC, "offset" DESC) AS INTEGER) AS rank
    FROM facts WHERE success
)
SELECT month, rank, topic, "partition", "offset", fee, event_time FROM r WHERE rank <= 2
