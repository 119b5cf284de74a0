-- uses: typed_requests
WITH asked AS (
    SELECT *, employee IS NULL OR employee IN (SELECT id FROM employees) AS has_manager
    FROM typed_requests WHERE target_table = 'departments'
), inserted AS (
    SELECT * FROM departments
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM departments) + row_number() OVER (ORDER BY request_id),
           name, employee
    FROM asked WHERE op = 'I' AND has_manager AND coalesce(length(name), 0) <= 32
), updated AS (
    SELECT id, name, if(department IS NULL, manager, chosen) AS manager
    FROM inserted LEFT JOIN (
        SELECT department, last(employee ORDER BY request_id) AS chosen
        FROM asked WHERE op = 'U' AND has_manager GROUP BY department) ON department = id
), closed AS (
    SELECT name FROM asked WHERE op = 'D'
    EXCEPT SELECT name FROM updated JOIN shifts ON department = id
), stages AS (
    SELECT 'before' AS stage, * FROM departments
    UNION ALL SELECT 'after_insert', * FROM inserted
    UNION ALL SELECT 'after_update', * FROM updated
    UNION ALL SELECT 'after_delete', * FROM updated ANTI JOIN closed USING (name)
)
SELECT stage, s.id, s.name AS department_name, e.name AS manager_name, e.surname AS manager_surname
FROM stages s LEFT JOIN employees e ON e.id = s.manager
