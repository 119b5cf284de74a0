-- uses: bookable_output
WITH steps AS (
    SELECT shift_date AS date_of_shift, department, count(*) FILTER (sign > 0) AS additions,
           count(*) FILTER (sign < 0) AS subtractions,
           list((sign * amount * unit_cost)::DECIMAL(20, 4) ORDER BY seq, leg) AS deltas
    FROM bookable_output
    GROUP BY ALL
)
SELECT date_of_shift, department, coalesce(additions, 0) AS additions,
       coalesce(subtractions, 0) AS subtractions,
       list_reduce(list_concat([cost::DECIMAL(20, 4)], coalesce(deltas, [])),
                   lambda total, delta: round(coalesce(total, 0) + delta, 2)::DECIMAL(20, 4))
           ::DECIMAL(18, 2) AS cost
FROM shifts LEFT JOIN steps USING (date_of_shift, department)
