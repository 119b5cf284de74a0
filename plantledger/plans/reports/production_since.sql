SELECT recipe, sum(amount)::DECIMAL(18, 2) AS total_amount
FROM production
WHERE shift_date > DATE '2017-04-01'
GROUP BY ALL
