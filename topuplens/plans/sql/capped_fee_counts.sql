SELECT requested_fee, least(count(*), 3) AS count FROM facts GROUP BY requested_fee
