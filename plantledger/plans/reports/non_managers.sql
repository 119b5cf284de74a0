SELECT 'lenient' AS mode_name, id, name, surname FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.manager = e.id)
UNION ALL
SELECT 'strict', id, name, surname FROM employees WHERE id <> ALL (SELECT manager FROM departments)
