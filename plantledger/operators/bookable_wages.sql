-- uses: roster_legs
-- The legs of the changes whose every leg has a listed shift.
SELECT l.*
FROM roster_legs l
LEFT JOIN shifts s ON s.date_of_shift = l.shift_date AND s.department = l.department
QUALIFY bool_and(s.department IS NOT NULL) OVER (PARTITION BY seq)
