-- uses: bookable_output, bookable_wages
WITH worths AS (
    (SELECT shift_date, department, floor(sign * amount * unit_cost * 100 + 0.5) AS cents
     FROM bookable_output
     QUALIFY bool_and(unit_cost IS NOT NULL) OVER (PARTITION BY seq))
    UNION ALL SELECT shift_date, department, sign * 1000 FROM bookable_wages
)
SELECT date_of_shift, s.department, count(*) AS legs,
       (coalesce(s.cost, 0) + sum(cents) * 0.01)::DECIMAL(18, 2) AS cost
FROM shifts s JOIN worths w ON date_of_shift = shift_date AND s.department = w.department
GROUP BY date_of_shift, s.department, s.cost
