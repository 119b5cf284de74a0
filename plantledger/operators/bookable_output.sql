-- uses: production_legs, recipe_unit_cost
-- The legs of the changes whose every leg has a listed shift and a recipe with a priced line.
SELECT l.*, unit_cost
FROM production_legs l
LEFT JOIN shifts s ON s.date_of_shift = l.shift_date AND s.department = l.department
LEFT JOIN recipe_unit_cost u ON u.recipe = l.recipe
QUALIFY bool_and(s.department IS NOT NULL AND u.recipe IS NOT NULL) OVER (PARTITION BY seq)
