SELECT f.date, f.hour, count(*) AS successes, CAST(sum(f.fee) AS BIGINT) AS fee
FROM facts f LEFT JOIN ledger l ON l.topic = f.topic AND l."partition" = f."partition"
WHERE f.success AND f."offset" >= coalesce(l.next_offset, 0)
GROUP BY f.date, f.hour
