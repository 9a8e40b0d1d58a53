SELECT r.topic, r."partition", r."offset", r.value
FROM records r LEFT JOIN ledger l ON l.topic = r.topic AND l."partition" = r."partition"
WHERE r."offset" >= coalesce(l.next_offset, 0)
