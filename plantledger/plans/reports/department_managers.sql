-- uses: department_directory
SELECT * FROM department_directory WHERE manager_name IS NOT NULL
