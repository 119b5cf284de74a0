-- uses: bookable_output, bookable_wages, recipe_unit_cost_history
WITH entries AS (
    SELECT 'production' AS feed, seq, leg, shift_date, department,
           (sign * amount * coalesce(h.unit_cost, o.unit_cost))::DECIMAL(20, 4) AS delta
    FROM bookable_output o
    ASOF LEFT JOIN recipe_unit_cost_history h ON h.recipe = o.recipe AND o.seq > h.from_seq
    UNION ALL
    SELECT 'roster', seq, leg, shift_date, department, sign * 10 FROM bookable_wages
)
SELECT e.*,
       list_reduce(list_concat([s.cost::DECIMAL(20, 4)], list(delta) OVER so_far),
                   lambda total, step: round(coalesce(total, 0) + step, 2)::DECIMAL(20, 4))
           ::DECIMAL(18, 2) AS balance
FROM entries e JOIN shifts s ON s.date_of_shift = e.shift_date AND s.department = e.department
WINDOW so_far AS (PARTITION BY shift_date, e.department ORDER BY seq, feed, leg)
