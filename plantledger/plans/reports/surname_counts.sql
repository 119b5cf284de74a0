SELECT surname, count(*) AS head_count FROM employees WHERE name = 'Belvan' GROUP BY ALL
