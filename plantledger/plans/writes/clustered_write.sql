SELECT 'employees_by_name' AS layout_name, count(*) AS row_count,
       count(DISTINCT (name, surname)) AS distinct_keys,
       count(*) FILTER (name = 'Belvan') AS lookup_rows
FROM employees
UNION ALL
SELECT 'production_by_amount', count(*), count(DISTINCT amount), count(*) FILTER (amount = 1)
FROM production
UNION ALL
SELECT 'production_by_recipe', count(*), count(DISTINCT recipe),
       count(*) FILTER (recipe = 'hearth sausage')
FROM production
