WITH RECURSIVE contents (recipe, ingredient, depth) USING KEY (recipe, ingredient) AS (
    SELECT recipe, ingredient, 1 FROM ingredients_in_recipes
    UNION ALL
    SELECT DISTINCT c.recipe, l.ingredient, c.depth + 1
    FROM contents c JOIN ingredients_in_recipes l ON l.recipe = c.ingredient
    ANTI JOIN recurring.contents known
        ON known.recipe = c.recipe AND known.ingredient = l.ingredient
)
SELECT *, ingredient IN (SELECT recipe FROM ingredients_in_recipes) AS house_made FROM contents
