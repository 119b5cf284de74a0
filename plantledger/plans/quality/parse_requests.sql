WITH shaped AS (
    SELECT request_id, nullif(date_text, '') AS d, nullif(number_text, '') AS n,
           regexp_full_match(d, '(\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4})( \d\d:[0-5]\d:[0-5]\d)?')
               AND d[12:13] < '24' AND NOT contains(d, '0000') AS is_date,
           regexp_full_match(n, '-?(\d+|\d*\.\d+)') AS is_number
    FROM write_requests
), parsed AS (
    SELECT *, if(is_date, try_strptime(d[:10], ['%Y-%m-%d', '%d.%m.%Y'])::DATE, NULL) AS day,
           if(is_number, try_cast(split_part(n, '.', 1) || '.'
               || rpad(split_part(n, '.', 2), 3, '0')
                                  AS DECIMAL(18, 3)), NULL) AS number
    FROM shaped
)
SELECT request_id,
       CASE WHEN d IS NULL THEN 'missing' WHEN day IS NULL THEN 'unreadable' ELSE 'ok' END
           AS date_status,
       day AS parsed_date,
       CASE WHEN n IS NULL THEN 'missing' WHEN NOT is_number THEN 'unreadable'
            WHEN abs(number) < 9999.995 THEN 'ok' ELSE 'too_large' END AS number_status,
       if(number_status = 'ok', round(number, 2), NULL)::DECIMAL(6, 2) AS parsed_number
FROM parsed
