SELECT employee, name, surname, phone, count(DISTINCT shift_date) AS shift_count,
       min(shift_date) AS first_date, max(shift_date) AS last_date,
       sum(amount)::DECIMAL(18, 2) AS affected_amount
FROM workers_on_shifts JOIN production USING (shift_date, department)
LEFT JOIN employees ON id = employee
WHERE recipe IN (SELECT recipe FROM ingredients_in_recipes WHERE ingredient = 'white pepper')
GROUP BY ALL
