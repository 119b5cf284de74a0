SELECT d.id, d.name AS department_name, e.name AS manager_name, e.surname AS manager_surname
FROM departments d LEFT JOIN employees e ON e.id = d.manager
ORDER BY d.id
