SELECT id, name, surname, count(*) AS shift_count
FROM employees JOIN workers_on_shifts ON id = employee
GROUP BY ALL
