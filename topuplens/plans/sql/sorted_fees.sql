SELECT row_number() OVER (ORDER BY fee, topic COLLATE "binary", "partition", "offset") AS pos,
       fee, topic, "partition", "offset"
FROM facts WHERE success
