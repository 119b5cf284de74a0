-- uses: table_profile
SELECT DISTINCT table_name, row_count FROM table_profile
