SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM console_lines WHERE value IS NOT NULL)
WHERE word <> '' GROUP BY word
