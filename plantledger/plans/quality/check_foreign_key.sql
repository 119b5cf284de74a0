WITH listed AS (SELECT date_of_shift AS shift_date, department FROM shifts)
SELECT 'departments' AS child_table, 'employees' AS parent_table, manager AS employee,
       d.id AS department, NULL::DATE AS shift_date, NULL::VARCHAR AS recipe,
       NULL::VARCHAR AS ingredient
FROM departments d ANTI JOIN employees e ON e.id = manager WHERE manager IS NOT NULL
UNION ALL SELECT 'shifts', 'departments', NULL, department, date_of_shift, NULL, NULL
FROM shifts ANTI JOIN departments ON id = department
UNION ALL SELECT 'ingredients_in_recipes', 'recipes', NULL, NULL, NULL, recipe, ingredient
FROM ingredients_in_recipes ANTI JOIN recipes ON name = recipe
UNION ALL SELECT 'ingredients_in_recipes', 'ingredients', NULL, NULL, NULL, recipe, ingredient
FROM ingredients_in_recipes ANTI JOIN ingredients ON name = ingredient
UNION ALL SELECT 'production', 'recipes', NULL, department, shift_date, recipe, NULL
FROM production ANTI JOIN recipes ON name = recipe
UNION ALL SELECT 'production', 'shifts', NULL, department, shift_date, recipe, NULL
FROM production ANTI JOIN listed USING (shift_date, department)
UNION ALL SELECT 'workers_on_shifts', 'employees', employee, department, shift_date, NULL, NULL
FROM workers_on_shifts ANTI JOIN employees ON id = employee
UNION ALL SELECT 'workers_on_shifts', 'shifts', employee, department, shift_date, NULL, NULL
FROM workers_on_shifts ANTI JOIN listed USING (shift_date, department)
