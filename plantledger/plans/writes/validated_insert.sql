-- uses: typed_requests, check_not_null, check_fits, key_findings
WITH inserts AS (
    SELECT *, target_table AS t FROM typed_requests WHERE op = 'I'
), parents AS (
    SELECT *,
           employee IS NULL OR employee IN (SELECT id FROM employees) AS has_employee,
           department IN (SELECT id FROM departments) AS has_department,
           recipe IN (SELECT s.name FROM recipes s)
               OR bool_or(t = 'recipes') OVER same_recipe AS has_recipe,
           recipe IN (SELECT s.recipe FROM ingredients_in_recipes s)
               OR bool_or(t = 'ingredients_in_recipes') OVER same_recipe AS has_line,
           ingredient IN (SELECT s.name FROM ingredients s)
               OR bool_or(t = 'ingredients') OVER same_ingredient AS has_ingredient,
           EXISTS (FROM shifts s WHERE date_of_shift = parsed_date AND s.department = i.department)
               OR bool_or(t = 'shifts') OVER same_shift AS has_shift
    FROM inserts i
    WINDOW same_recipe AS (PARTITION BY batch_id, recipe ORDER BY request_id),
           same_ingredient AS (PARTITION BY batch_id, ingredient ORDER BY request_id),
           same_shift AS (PARTITION BY batch_id, parsed_date, department ORDER BY request_id)
), flagged AS (
    SELECT request_id FROM check_not_null
    UNION SELECT request_id FROM check_fits
    UNION SELECT request_id FROM key_findings
), judged AS (
    SELECT batch_id, request_id NOT IN (FROM flagged) AND CASE t
               WHEN 'employees' THEN true
               WHEN 'recipes' THEN true
               WHEN 'departments' THEN has_employee
               WHEN 'ingredients' THEN parsed_number > 0
               WHEN 'shifts' THEN has_department
               WHEN 'ingredients_in_recipes' THEN
                   has_recipe AND has_ingredient
                       AND (number_status = 'missing' OR parsed_number > 0)
               WHEN 'production' THEN has_shift AND has_recipe AND has_line AND parsed_number > 0
               WHEN 'workers_on_shifts' THEN has_shift AND has_employee END AS is_sound
    FROM parents
)
SELECT batch_id, count(*) AS requests, count(*) FILTER (is_sound IS NOT TRUE) AS bad_requests,
       bad_requests = 0 AS accepted
FROM judged
GROUP BY batch_id
