WITH staff AS (
    SELECT id FROM employees
    WHERE length(name) BETWEEN 1 AND 32 AND length(surname) BETWEEN 1 AND 32
      AND coalesce(length(phone), 0) <= 16
), sites AS (
    SELECT id FROM departments
    WHERE coalesce(length(name), 0) <= 32 AND (manager IS NULL OR manager IN (FROM staff))
), pantry AS (
    SELECT name FROM ingredients WHERE length(name) BETWEEN 1 AND 256 AND price_per_unit > 0
), cookbook AS (
    SELECT name FROM recipes WHERE length(name) BETWEEN 1 AND 32
), lines AS (
    SELECT recipe FROM ingredients_in_recipes
    WHERE recipe IN (FROM cookbook) AND ingredient IN (FROM pantry) AND length(ingredient) <= 32
      AND coalesce(amount, 1) > 0
), calendar AS (
    SELECT date_of_shift AS shift_date, department FROM shifts WHERE department IN (FROM sites)
), output AS (
    SELECT 1 FROM production SEMI JOIN calendar USING (shift_date, department)
    WHERE amount > 0 AND recipe IN (FROM lines)
), roster AS (
    SELECT 1 FROM workers_on_shifts SEMI JOIN calendar USING (shift_date, department)
    WHERE employee IN (FROM staff)
), counts (table_name, rows_read, rows_loaded) AS (
    SELECT 'employees', count(*), (SELECT count(*) FROM staff) FROM employees
    UNION ALL SELECT 'departments', count(*), (SELECT count(*) FROM sites) FROM departments
    UNION ALL SELECT 'ingredients', count(*), (SELECT count(*) FROM pantry) FROM ingredients
    UNION ALL SELECT 'recipes', count(*), (SELECT count(*) FROM cookbook) FROM recipes
    UNION ALL SELECT 'ingredients_in_recipes', count(*), (SELECT count(*) FROM lines)
              FROM ingredients_in_recipes
    UNION ALL SELECT 'shifts', count(*), (SELECT count(*) FROM calendar) FROM shifts
    UNION ALL SELECT 'production', count(*), (SELECT count(*) FROM output) FROM production
    UNION ALL SELECT 'workers_on_shifts', count(*), (SELECT count(*) FROM roster)
              FROM workers_on_shifts
)
SELECT *, rows_read - rows_loaded AS rows_set_aside FROM counts
