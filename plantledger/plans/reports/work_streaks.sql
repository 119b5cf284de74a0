WITH days AS (
    SELECT *, if(lag(shift_date) OVER career = shift_date - 1, NULL, shift_date) AS fresh_start
    FROM workers_on_shifts
    WINDOW career AS (PARTITION BY employee ORDER BY shift_date)
)
SELECT employee, first_date, max(shift_date) AS last_date, count(*) AS day_count,
       count(DISTINCT department) AS department_count
FROM (SELECT *, max(fresh_start) OVER (PARTITION BY employee ORDER BY shift_date) AS first_date
      FROM days)
GROUP BY employee, first_date
