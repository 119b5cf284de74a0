-- uses: department_managers
SELECT manager_name AS name, manager_surname AS surname FROM department_managers
