-- The used images of the roster changes that have no flaw, each change once.
WITH sound AS (
    SELECT DISTINCT * FROM roster_changes
    WHERE op IN ('I', 'U', 'D')
      AND (op = 'I' OR (old_employee IS NOT NULL AND old_shift_date IS NOT NULL
                        AND old_department IS NOT NULL))
      AND (op = 'D' OR (new_employee IS NOT NULL AND new_shift_date IS NOT NULL
                        AND new_department IS NOT NULL))
)
SELECT seq, 1 AS leg, 1 AS sign, new_employee AS employee, new_shift_date AS shift_date,
       new_department AS department
FROM sound WHERE op <> 'D'
UNION ALL
SELECT seq, if(op = 'U', 2, 1), -1, old_employee, old_shift_date, old_department
FROM sound WHERE op <> 'I'
