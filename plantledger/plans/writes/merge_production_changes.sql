-- uses: production_legs
SELECT shift_date, department, recipe, amount
FROM (SELECT * FROM production_legs UNION ALL BY NAME SELECT *, 1 AS sign FROM production)
QUALIFY row_number() OVER (PARTITION BY shift_date, department, recipe
                           ORDER BY seq DESC NULLS LAST, sign DESC) = 1 AND sign > 0
