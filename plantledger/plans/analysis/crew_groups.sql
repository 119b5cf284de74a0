WITH RECURSIVE colleagues AS (
    SELECT DISTINCT a.employee, b.employee AS colleague
    FROM workers_on_shifts a JOIN workers_on_shifts b USING (shift_date, department)
), reached AS (
    SELECT * FROM colleagues
    UNION
    SELECT r.employee, c.colleague FROM reached r JOIN colleagues c ON c.employee = r.colleague
)
SELECT employee, min(colleague) AS group_id, count(*) AS group_size FROM reached GROUP BY employee
