WITH f AS (
    SELECT f.* FROM facts f LEFT JOIN ledger l ON l.topic = f.topic AND l."partition" = f."partition"
    WHERE NOT f.success AND f."offset" >= coalesce(l.next_offset, 0)
), g AS (
    SELECT date, hour, province, count(*) AS failures,
           max(struct_pack(t := topic, p := "partition", o := "offset")) AS last
    FROM f GROUP BY date, hour, province
)
SELECT date, hour, province, failures, last.t || ':' || last.p || ':' || last.o AS last_record FROM g
