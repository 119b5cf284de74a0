SELECT name AS department_name, count(*) AS shift_count
FROM departments JOIN shifts ON id = department
GROUP BY ALL
ORDER BY department_name NULLS LAST
