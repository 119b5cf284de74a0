-- uses: recipe_unit_cost
SELECT shift_date, department, count(unit_cost) AS costed_rows,
       count(*) - count(unit_cost) AS skipped_rows,
       sum(round(unit_cost * amount, 2))::DECIMAL(18, 2) AS material_cost
FROM production LEFT JOIN recipe_unit_cost USING (recipe)
GROUP BY shift_date, department
