-- uses: recipe_bom, recipe_batch_cost, department_managers, shifts_per_department, non_managers
-- uses: employee_shift_counts, frequent_recipes, recipes_introduced_after, production_since
SELECT 'employees' AS report, count(*) AS row_count FROM employees
UNION ALL SELECT 'ingredients', count(*) FROM ingredients
UNION ALL SELECT 'recipes', count(*) FROM recipes
UNION ALL SELECT 'recipe_bom', count(*) FROM recipe_bom
UNION ALL SELECT 'recipe_batch_cost', count(*) FROM recipe_batch_cost
UNION ALL SELECT 'department_managers', count(*) FROM department_managers
UNION ALL SELECT 'shifts_per_department', count(*) FROM shifts_per_department
UNION ALL SELECT 'non_managers', count(*) FROM non_managers WHERE mode_name = 'strict'
UNION ALL SELECT 'employee_shift_counts', count(*) FROM employee_shift_counts
UNION ALL SELECT 'frequent_recipes', count(*) FROM frequent_recipes
UNION ALL SELECT 'recipes_introduced_after', count(*) FROM recipes_introduced_after
UNION ALL SELECT 'production_since', count(*) FROM production_since
