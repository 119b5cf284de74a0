-- Every shift with the rows and kilos of its output, its workers and its stored cost.
SELECT date_of_shift, s.department, coalesce(production_rows, 0) AS production_rows,
       coalesce(total_amount, 0)::DECIMAL(18, 2) AS total_amount, coalesce(workers, 0) AS workers,
       cost::DECIMAL(18, 2) AS cost
FROM shifts s
LEFT JOIN (SELECT shift_date, department, count(*) AS production_rows, sum(amount) AS total_amount
           FROM production GROUP BY ALL) p
       ON p.shift_date = date_of_shift AND p.department = s.department
LEFT JOIN (SELECT shift_date, department, count(*) AS workers FROM workers_on_shifts GROUP BY ALL) w
       ON w.shift_date = date_of_shift AND w.department = s.department
