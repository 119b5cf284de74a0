-- uses: shift_material_cost, shift_labour_cost
SELECT shift_date AS date_of_shift, department,
       list_sum([material_cost, labour_cost])::DECIMAL(18, 2) AS cost
FROM (SELECT date_of_shift AS shift_date, department FROM shifts)
LEFT JOIN shift_material_cost USING (shift_date, department)
LEFT JOIN shift_labour_cost USING (shift_date, department)
