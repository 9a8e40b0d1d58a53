WITH present AS (
    SELECT topic, "partition", min("offset") AS low, max("offset") + 1 AS high
    FROM (SELECT topic, "partition", "offset" FROM topup_messages UNION ALL SELECT topic, "partition", "offset" FROM order_messages)
    WHERE topic IN ('topup-notify', 'order-flow') GROUP BY ALL
)
SELECT p.topic, p."partition", CASE WHEN next_offset BETWEEN low AND high THEN next_offset ELSE low END AS start_offset
FROM present p LEFT JOIN ledger l ON l.topic = p.topic AND l."partition" = p."partition"
