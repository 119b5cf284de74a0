-- uses: roster_legs
SELECT employee, shift_date, department
FROM (SELECT * FROM roster_legs UNION ALL BY NAME SELECT *, 1 AS sign FROM workers_on_shifts)
QUALIFY row_number() OVER (PARTITION BY employee, shift_date
                           ORDER BY seq DESC NULLS LAST, sign DESC) = 1 AND sign > 0
