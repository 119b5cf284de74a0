-- uses: typed_requests
WITH deletes AS (
    SELECT *, target_table AS t FROM typed_requests WHERE op = 'D'
), activity AS (
    SELECT shift_date, department FROM production
    UNION ALL SELECT shift_date, department FROM workers_on_shifts
), referrers AS (
    SELECT request_id, t FROM deletes r
    JOIN employees ON id = r.employee JOIN workers_on_shifts USING (employee) WHERE t = 'employees'
    UNION ALL SELECT request_id, t FROM deletes
    JOIN departments USING (name) JOIN shifts s ON s.department = id WHERE t = 'departments'
    UNION ALL SELECT request_id, t FROM deletes r
    JOIN recipes c ON c.name = r.recipe JOIN production USING (recipe) WHERE t = 'recipes'
    UNION ALL SELECT request_id, t FROM deletes r
    JOIN shifts s ON date_of_shift = parsed_date AND s.department = r.department
    JOIN activity a ON shift_date = parsed_date AND a.department = r.department WHERE t = 'shifts'
)
SELECT request_id, t AS target_table, count(*) AS referring_rows FROM referrers GROUP BY ALL
