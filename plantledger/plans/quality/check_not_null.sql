WITH fields AS (
    SELECT request_id, target_table, field_name, content
    FROM (SELECT * REPLACE (employee::VARCHAR AS employee, department::VARCHAR AS department)
          FROM write_requests WHERE op = 'I')
    UNPIVOT INCLUDE NULLS (content FOR field_name IN (
        employee, department, name, surname, recipe, ingredient, date_text, number_text))
), required (target_table, names) AS (
    VALUES ('employees', ['name', 'surname']),
           ('ingredients', ['ingredient', 'number_text']),
           ('recipes', ['recipe']),
           ('shifts', ['date_text', 'department']),
           ('ingredients_in_recipes', ['recipe', 'ingredient']),
           ('production', ['date_text', 'department', 'recipe', 'number_text']),
           ('workers_on_shifts', ['employee', 'date_text', 'department'])
)
SELECT request_id, target_table, field_name
FROM fields JOIN required USING (target_table)
WHERE list_contains(names, field_name) AND coalesce(content, '') = ''
