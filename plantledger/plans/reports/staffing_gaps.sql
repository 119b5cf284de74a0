WITH counted AS (
    SELECT date_of_shift, department,
           (SELECT count(*) FROM production p
            WHERE p.shift_date = date_of_shift AND p.department = s.department) AS production_rows,
           (SELECT count(*) FROM workers_on_shifts w
            WHERE w.shift_date = date_of_shift AND w.department = s.department) AS workers
    FROM shifts s
)
SELECT *, CASE WHEN production_rows > 0 THEN 'unstaffed' WHEN workers > 0 THEN 'no_output'
               ELSE 'unused' END AS gap_kind
FROM counted
WHERE production_rows = 0 OR workers = 0
