WITH RECURSIVE sources AS (
    SELECT shift_date, department FROM production WHERE recipe = 'hearth sausage' AND amount = 1.1
), careers AS (
    SELECT *, lead(shift_date) OVER days AS next_date, lead(department) OVER days AS next_department
    FROM workers_on_shifts
    WINDOW days AS (PARTITION BY employee ORDER BY shift_date)
), exposed AS (
    SELECT * FROM sources
    UNION
    SELECT next_date, next_department FROM careers JOIN exposed USING (shift_date, department)
)
SELECT employee, shift_date AS exposed_on, department,
       (shift_date, department) IN (SELECT (shift_date, department) FROM sources) AS at_source
FROM workers_on_shifts JOIN exposed USING (shift_date, department)
QUALIFY shift_date = min(shift_date) OVER (PARTITION BY employee)
