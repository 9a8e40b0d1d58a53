SELECT orderId, count(*) AS notices,
       list_sort(list(topic || ':' || "partition" || ':' || "offset")) AS offsets
FROM facts WHERE orderId IS NOT NULL
GROUP BY orderId HAVING count(*) >= 2
