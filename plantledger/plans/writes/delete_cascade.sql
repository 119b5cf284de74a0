-- uses: granted_deletes
SELECT * FROM ingredients_in_recipes
WHERE recipe NOT IN (SELECT r.name FROM recipes r JOIN granted_deletes g ON g.recipe = r.name
                     WHERE target_table = 'recipes')
  AND ingredient NOT IN (SELECT i.name FROM ingredients i
                         JOIN granted_deletes g ON g.ingredient = i.name
                         WHERE target_table = 'ingredients')
