-- uses: typed_requests
WITH versions AS (
    SELECT *, NULL::BIGINT AS request_id FROM ingredients_in_recipes
    UNION ALL
    SELECT recipe, ingredient, parsed_number, request_id
    FROM typed_requests
    WHERE op IN ('I', 'U') AND target_table = 'ingredients_in_recipes'
      AND recipe IN (SELECT r.name FROM recipes r) AND length(recipe) <= 32
      AND ingredient IN (SELECT i.name FROM ingredients i) AND length(ingredient) <= 32
      AND (number_status = 'missing' OR parsed_number > 0)
)
SELECT * FROM versions
QUALIFY row_number() OVER (PARTITION BY recipe, ingredient ORDER BY request_id DESC NULLS LAST) = 1
