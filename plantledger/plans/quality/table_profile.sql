WITH catalogue (table_name, column_names) AS (
    VALUES ('employees', ['id', 'name', 'surname', 'phone']),
           ('departments', ['id', 'name', 'manager']),
           ('ingredients', ['name', 'price_per_unit']),
           ('recipes', ['name']),
           ('ingredients_in_recipes', ['recipe', 'ingredient', 'amount']),
           ('shifts', ['date_of_shift', 'department', 'cost']),
           ('production', ['shift_date', 'department', 'recipe', 'amount']),
           ('workers_on_shifts', ['employee', 'shift_date', 'department'])
), cells AS (
    SELECT 'employees' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM employees)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'departments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM departments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'ingredients', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ingredients)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'recipes', * FROM (SELECT COLUMNS(*)::VARCHAR FROM recipes)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'ingredients_in_recipes', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ingredients_in_recipes)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'shifts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM shifts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'production', * FROM (SELECT COLUMNS(*)::VARCHAR FROM production)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'workers_on_shifts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM workers_on_shifts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), ordered AS (
    -- Numbers sort by value. Text, and dates written as text, sort as they are.
    SELECT *, if(column_name IN ('name', 'surname', 'phone', 'recipe', 'ingredient'), NULL,
                 try_cast(cell AS DECIMAL(38, 2))) AS number
    FROM cells
)
SELECT table_name, column_name, count(o.table_name) AS row_count,
       row_count - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
       arg_min(cell, (number, cell)) AS min_value, arg_max(cell, (number, cell)) AS max_value
FROM (SELECT table_name, unnest(column_names) AS column_name FROM catalogue)
LEFT JOIN ordered o USING (table_name, column_name)
GROUP BY table_name, column_name
