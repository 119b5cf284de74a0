WITH observations AS (
    SELECT s.department, cost, coalesce(sum(amount), 0) AS kilos
    FROM shifts s LEFT JOIN production p
        ON shift_date = date_of_shift AND p.department = s.department
    WHERE cost IS NOT NULL
    GROUP BY date_of_shift, s.department, cost
)
SELECT department, count(*) AS shift_count,
       if(count(DISTINCT kilos) > 1, regr_intercept(cost, kilos), NULL) AS fixed_cost,
       if(count(DISTINCT kilos) > 1, regr_slope(cost, kilos), NULL) AS cost_per_kilo,
       if(count(DISTINCT kilos) > 1 AND count(DISTINCT cost) > 1, regr_r2(cost, kilos), NULL)
           AS r_squared
FROM observations
GROUP BY department
