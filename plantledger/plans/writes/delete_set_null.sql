-- uses: granted_deletes
SELECT id, name, if(cleared, NULL, manager) AS manager, cleared
FROM (SELECT *, EXISTS (FROM granted_deletes JOIN employees e ON e.id = employee
                        WHERE target_table = 'employees' AND employee = manager) AS cleared
      FROM departments)
