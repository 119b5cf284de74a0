SELECT shift_date, department, count(*) AS workers, (count(*) * 10)::DECIMAL(18, 2) AS labour_cost
FROM workers_on_shifts
GROUP BY shift_date, department
