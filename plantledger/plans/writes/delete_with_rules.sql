-- uses: granted_deletes, delete_cascade, delete_set_null
WITH g AS (
    SELECT *, target_table AS t FROM granted_deletes
), kept_departments AS (
    SELECT * FROM delete_set_null d ANTI JOIN g ON t = 'departments' AND g.name = d.name
), counts (table_name, rows_before, rows_after) AS (
    SELECT 'employees', (SELECT count(*) FROM employees), count(*)
    FROM employees ANTI JOIN g ON t = 'employees' AND employee = id
    UNION ALL SELECT 'departments', (SELECT count(*) FROM departments), count(*)
    FROM kept_departments
    UNION ALL SELECT 'ingredients', (SELECT count(*) FROM ingredients), count(*)
    FROM ingredients i ANTI JOIN g ON t = 'ingredients' AND ingredient = i.name
    UNION ALL SELECT 'recipes', (SELECT count(*) FROM recipes), count(*)
    FROM recipes r ANTI JOIN g ON t = 'recipes' AND recipe = r.name
    UNION ALL SELECT 'shifts', (SELECT count(*) FROM shifts), count(*)
    FROM shifts s ANTI JOIN g
        ON t = 'shifts' AND parsed_date = date_of_shift AND g.department = s.department
    UNION ALL SELECT 'ingredients_in_recipes', (SELECT count(*)
    FROM ingredients_in_recipes), count(*)
    FROM delete_cascade
    UNION ALL SELECT 'production', count(*), count(*) FROM production
    UNION ALL SELECT 'workers_on_shifts', count(*), count(*) FROM workers_on_shifts
)
SELECT table_name, rows_before, rows_before - rows_after AS rows_deleted,
       if(table_name = 'departments', (SELECT count(*) FROM kept_departments WHERE cleared), 0)
           AS rows_changed,
       rows_after
FROM counts
