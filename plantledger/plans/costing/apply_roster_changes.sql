-- uses: bookable_wages
SELECT date_of_shift, s.department, count(*) FILTER (sign > 0) AS wages_added,
       count(*) FILTER (sign < 0) AS wages_removed,
       coalesce(coalesce(s.cost, 0) + 10 * sum(sign), s.cost)::DECIMAL(18, 2) AS cost
FROM shifts s LEFT JOIN bookable_wages w
    ON date_of_shift = shift_date AND s.department = w.department
GROUP BY date_of_shift, s.department, s.cost
