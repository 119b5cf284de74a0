SELECT department, month_start,
       row_number() OVER (PARTITION BY department, month_start ORDER BY total DESC, recipe)::INT
           AS recipe_rank,
       recipe, total::DECIMAL(18, 2) AS total_amount
FROM (SELECT department, date_trunc('month', shift_date)::DATE AS month_start, recipe,
             sum(amount) AS total
      FROM production GROUP BY ALL)
QUALIFY recipe_rank <= 3
