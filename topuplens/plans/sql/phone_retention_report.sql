WITH active AS (
    SELECT DISTINCT phoneno, CAST(date_trunc('week', event_time) AS DATE) AS week FROM all_facts WHERE success AND phoneno IS NOT NULL
), firsts AS (
    SELECT phoneno, min(week) AS first FROM active GROUP BY phoneno
)
SELECT strftime(f.first, '%Y-%m-%d') AS first_week, CAST((week - f.first) // 7 AS INTEGER) AS weeks_later,
       (SELECT count(*) FROM firsts g WHERE g.first = f.first) AS first_phones, count(*) AS phones
FROM active JOIN firsts f USING (phoneno) GROUP BY f.first, week
