-- uses: typed_requests
SELECT *, NULL::BIGINT AS request_id FROM employees
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM employees) + row_number() OVER (ORDER BY request_id),
       name, surname, phone, request_id
FROM typed_requests
WHERE op = 'I' AND target_table = 'employees' AND length(name) <= 32 AND length(surname) <= 32
  AND coalesce(length(phone), 0) <= 16
