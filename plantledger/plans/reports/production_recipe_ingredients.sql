SELECT p.*, l.ingredient
FROM production p JOIN ingredients_in_recipes l USING (recipe)
WHERE p.amount = 1.1 AND recipe = 'hearth sausage'
