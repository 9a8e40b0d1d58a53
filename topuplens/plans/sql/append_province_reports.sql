SELECT 'province_failure_ratio' AS report, count(DISTINCT (date, province)) AS rows FROM facts
UNION ALL
SELECT 'province_hourly_revenue', count(DISTINCT (date, hour, province)) FROM facts WHERE success
UNION ALL
SELECT 'province_minute_revenue', count(DISTINCT (date, hour, minute, province)) FROM facts WHERE success
