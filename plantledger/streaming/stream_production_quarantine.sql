-- uses: recipe_batch_cost
WITH images AS (
    SELECT seq, op, old_shift_date AS day, old_department AS site, old_recipe AS product,
           old_amount AS kilos, false AS is_new
    FROM production_changes WHERE op <> 'I'
    UNION ALL
    SELECT seq, op, new_shift_date, new_department, new_recipe, new_amount, true
    FROM production_changes WHERE op <> 'D'
)
SELECT seq, op,
       CASE WHEN op NOT IN ('I', 'U', 'D') THEN 'bad_op'
            WHEN bool_or(day IS NULL OR site IS NULL OR product IS NULL OR kilos IS NULL)
                THEN 'missing_field'
            WHEN bool_or(is_new AND kilos <= 0) THEN 'not_positive'
            WHEN bool_or(s.department IS NULL) THEN 'unknown_shift'
            WHEN bool_or(r.name IS NULL) THEN 'unknown_recipe'
            WHEN bool_or(b.recipe IS NULL) THEN 'no_lines' END AS reason
FROM images
LEFT JOIN shifts s ON s.date_of_shift = day AND s.department = site
LEFT JOIN recipes r ON r.name = product
LEFT JOIN recipe_batch_cost b ON b.recipe = product
GROUP BY seq, op
HAVING reason IS NOT NULL
