SELECT 'shifts' AS table_name, row_number() OVER (ORDER BY date_of_shift, department) AS ordinal,
       date_of_shift, department, NULL::VARCHAR AS name
FROM shifts
UNION ALL SELECT 'recipes', row_number() OVER (ORDER BY name), NULL, NULL, name FROM recipes
UNION ALL SELECT 'ingredients', row_number() OVER (ORDER BY name), NULL, NULL, name FROM ingredients
