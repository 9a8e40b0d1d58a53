SELECT DISTINCT requested_fee FROM facts ORDER BY requested_fee
