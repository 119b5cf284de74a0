-- uses: recipe_unit_cost, shift_labour_cost
WITH shares AS (
    SELECT recipe, amount,
           coalesce(labour_cost, 0)::DOUBLE * amount
               / sum(amount) OVER (PARTITION BY shift_date, department) AS wages
    FROM production LEFT JOIN shift_labour_cost USING (shift_date, department)
    WHERE amount > 0
)
SELECT recipe, sum(amount)::DECIMAL(18, 2) AS total_amount, unit_cost, sum(wages) AS labour_cost,
       unit_cost + sum(wages) / sum(amount) AS full_unit_cost
FROM shares LEFT JOIN recipe_unit_cost USING (recipe)
GROUP BY recipe, unit_cost
