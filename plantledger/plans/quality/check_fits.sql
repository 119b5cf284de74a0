-- uses: typed_requests
WITH fields AS (
    SELECT request_id, target_table, number_status, field_name, length(content)::INT AS text_length
    FROM (SELECT * FROM typed_requests WHERE op = 'I')
    UNPIVOT (content FOR field_name IN (name, surname, phone, recipe, ingredient, number_text))
), limits (target_table, field_name, longest) AS (
    VALUES ('employees', 'name', 32), ('employees', 'surname', 32), ('employees', 'phone', 16),
           ('departments', 'name', 32), ('recipes', 'recipe', 32),
           ('ingredients', 'ingredient', 256), ('ingredients', 'number_text', NULL),
           ('production', 'recipe', 32), ('production', 'number_text', NULL),
           ('ingredients_in_recipes', 'recipe', 32), ('ingredients_in_recipes', 'ingredient', 32),
           ('ingredients_in_recipes', 'number_text', NULL)
)
SELECT request_id, target_table, field_name,
       if(longest IS NULL, 'too_large', 'too_long') AS rule_name, text_length
FROM fields JOIN limits USING (target_table, field_name)
WHERE coalesce(text_length > longest, number_status = 'too_large')
