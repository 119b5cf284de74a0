-- uses: typed_requests
SELECT *, NULL::BIGINT AS request_id FROM shifts
UNION ALL
SELECT parsed_date, r.department, NULL, min(request_id)
FROM typed_requests r ANTI JOIN shifts s
    ON date_of_shift = parsed_date AND s.department = r.department
WHERE op = 'I' AND target_table = 'shifts' AND date_status = 'ok'
  AND r.department IN (SELECT id FROM departments)
GROUP BY parsed_date, r.department
