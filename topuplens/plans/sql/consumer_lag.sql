WITH ids AS (SELECT DISTINCT topic, "partition", "offset" FROM topup_messages),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM ids GROUP BY 1, 2),
parts AS (
    SELECT coalesce(l.topic, e.topic) AS topic, coalesce(l."partition", e."partition") AS "partition",
           l.next_offset, e.end_offset
    FROM ledger l FULL OUTER JOIN ends e ON l.topic = e.topic AND l."partition" = e."partition"
)
SELECT p.topic, p."partition", p.next_offset, p.end_offset,
       (SELECT count(*) FROM ids i WHERE i.topic = p.topic AND i."partition" = p."partition"
                                    AND i."offset" >= coalesce(p.next_offset, 0)) AS unread
FROM parts p
