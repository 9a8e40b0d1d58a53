WITH seen AS (SELECT topic, "partition", max("offset") + 1 AS s FROM topup_messages GROUP BY 1, 2)
SELECT coalesce(l.topic, s.topic) AS topic, coalesce(l."partition", s."partition") AS "partition",
       greatest(coalesce(l.next_offset, 0), coalesce(s.s, 0)) AS next_offset
FROM ledger l FULL OUTER JOIN seen s ON l.topic = s.topic AND l."partition" = s."partition"
