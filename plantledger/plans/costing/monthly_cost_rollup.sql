-- uses: recipe_unit_cost
WITH items AS (
    SELECT shift_date, department, amount, round(unit_cost * amount, 2) AS material, 0 AS labour
    FROM production LEFT JOIN recipe_unit_cost USING (recipe)
    UNION ALL SELECT shift_date, department, 0, 0, 10 FROM workers_on_shifts
)
SELECT ['month', 'department', NULL, 'total'][grouping(department, month_start) + 1] AS level_name,
       department, month_start, count(DISTINCT (shift_date, department)) AS active_shifts,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total_amount,
       coalesce(sum(material), 0)::DECIMAL(18, 2) AS material_cost,
       coalesce(sum(labour), 0)::DECIMAL(18, 2) AS labour_cost,
       (material_cost + labour_cost)::DECIMAL(18, 2) AS total_cost
FROM (SELECT *, date_trunc('month', shift_date)::DATE AS month_start FROM items)
GROUP BY ROLLUP (department, month_start)
