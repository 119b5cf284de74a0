-- uses: roster_legs
WITH seen AS (
    SELECT seq, sign, l.department,
           CASE lag(sign) OVER history WHEN 1 THEN lag(l.department) OVER history WHEN -1 THEN NULL
                ELSE w.department END AS found_department
    FROM roster_legs l LEFT JOIN workers_on_shifts w USING (employee, shift_date)
    WINDOW history AS (PARTITION BY employee, shift_date ORDER BY seq, sign)
)
SELECT seq,
       CASE WHEN sign > 0 THEN 'key_taken' WHEN found_department IS NULL THEN 'missing_row'
            ELSE 'stale_image' END AS problem,
       found_department
FROM seen
WHERE found_department IS DISTINCT FROM if(sign > 0, NULL, department)
