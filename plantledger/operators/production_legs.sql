-- The used images of the production changes that have no flaw, each change once.
WITH sound AS (
    SELECT DISTINCT * FROM production_changes
    WHERE op IN ('I', 'U', 'D')
      AND (op = 'I' OR (old_shift_date IS NOT NULL AND old_department IS NOT NULL
                        AND old_recipe IS NOT NULL AND old_amount IS NOT NULL))
      AND (op = 'D' OR (new_shift_date IS NOT NULL AND new_department IS NOT NULL
                        AND new_recipe IS NOT NULL AND new_amount > 0))
)
SELECT seq, changed_at, 1 AS leg, -1 AS sign, old_shift_date AS shift_date,
       old_department AS department, old_recipe AS recipe, old_amount AS amount
FROM sound WHERE op <> 'I'
UNION ALL
SELECT seq, changed_at, if(op = 'U', 2, 1), 1,
    new_shift_date, new_department, new_recipe, new_amount
FROM sound WHERE op <> 'D'
