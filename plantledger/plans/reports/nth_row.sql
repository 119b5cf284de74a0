SELECT row_number() OVER (ORDER BY date_of_shift, department) AS ordinal, *
FROM shifts
QUALIFY ordinal = ceil(count(*) OVER () / 2)
