-- uses: recipe_unit_cost
SELECT p.*, if(u.recipe IS NULL, 'no_lines', 'no_weight') AS rule_name
FROM production p LEFT JOIN recipe_unit_cost u ON u.recipe = p.recipe
WHERE unit_cost IS NULL
