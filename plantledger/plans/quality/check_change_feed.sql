-- uses: production_legs
WITH seen AS (
    SELECT seq, sign, l.amount,
           CASE lag(sign) OVER history WHEN 1 THEN lag(l.amount) OVER history WHEN -1 THEN NULL
                ELSE p.amount END AS found_amount
    FROM production_legs l LEFT JOIN production p USING (shift_date, department, recipe)
    WINDOW history AS (PARTITION BY shift_date, department, recipe ORDER BY seq, leg)
)
SELECT seq,
       CASE WHEN sign > 0 THEN 'key_taken' WHEN found_amount IS NULL THEN 'missing_row'
            ELSE 'stale_image' END AS problem,
       found_amount
FROM seen
WHERE found_amount IS DISTINCT FROM if(sign > 0, NULL, amount)
