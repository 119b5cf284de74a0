WITH lines AS (
    SELECT recipe, ingredient, count(*) OVER (PARTITION BY recipe) AS size
    FROM ingredients_in_recipes
)
SELECT a.recipe AS recipe_a, b.recipe AS recipe_b, count(*) AS shared_count,
       a.size + b.size - count(*) AS union_count
FROM lines a JOIN lines b ON a.ingredient = b.ingredient AND a.recipe < b.recipe
GROUP BY a.recipe, b.recipe, a.size, b.size
HAVING 5 * shared_count >= 4 * union_count
