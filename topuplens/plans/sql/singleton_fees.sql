SELECT requested_fee FROM facts GROUP BY requested_fee HAVING count(*) = 1
