-- uses: recipe_unit_cost
SELECT name AS ingredient, price_per_unit, unit_cost,
       (price_per_unit - unit_cost)::DECIMAL(18, 2) AS price_gap,
       (SELECT count(*) FROM ingredients_in_recipes l WHERE l.ingredient = name) AS recipes_using
FROM ingredients JOIN recipe_unit_cost ON recipe = name
