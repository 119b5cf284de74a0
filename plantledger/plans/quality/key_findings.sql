-- uses: typed_requests
-- The inserts whose key is incomplete, stored already, or sent before.
WITH keyed AS (
    SELECT request_id, target_table,
           CASE target_table
               WHEN 'ingredients' THEN [ingredient]
               WHEN 'recipes' THEN [recipe]
               WHEN 'shifts' THEN [parsed_date::VARCHAR, department::VARCHAR]
               WHEN 'ingredients_in_recipes' THEN [recipe, ingredient]
               WHEN 'production' THEN [parsed_date::VARCHAR, department::VARCHAR, recipe]
               WHEN 'workers_on_shifts' THEN [parsed_date::VARCHAR, employee::VARCHAR] END AS parts
    FROM typed_requests
    WHERE op = 'I' AND parts IS NOT NULL
), held (target_table, parts, is_held) AS (
    SELECT 'ingredients', [name], true FROM ingredients
    UNION ALL SELECT 'recipes', [name], true FROM recipes
    UNION ALL SELECT 'shifts', [date_of_shift::VARCHAR, department::VARCHAR], true FROM shifts
    UNION ALL SELECT 'ingredients_in_recipes', [recipe, ingredient], true
    FROM ingredients_in_recipes
    UNION ALL SELECT 'production', [shift_date::VARCHAR, department::VARCHAR, recipe], true
              FROM production
    UNION ALL SELECT 'workers_on_shifts', [shift_date::VARCHAR, employee::VARCHAR], true
              FROM workers_on_shifts
)
SELECT request_id, target_table,
       CASE WHEN list_count(parts) < len(parts) THEN 'null_key' WHEN is_held THEN 'stored'
            WHEN first_id < request_id THEN 'repeated' END AS rule_name,
       if(rule_name = 'repeated', first_id, NULL) AS first_request_id
FROM (SELECT *, min(request_id) OVER (PARTITION BY target_table, parts) AS first_id FROM keyed)
LEFT JOIN held USING (target_table, parts)
WHERE rule_name IS NOT NULL
