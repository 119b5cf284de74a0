SELECT recipe, ingredient, amount, price_per_unit
FROM ingredients_in_recipes JOIN ingredients ON ingredient = name
WHERE recipe IN (SELECT name FROM recipes)
ORDER BY recipe, amount DESC NULLS FIRST
