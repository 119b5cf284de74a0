SELECT p.*, s.date_of_shift, s.department AS shift_department, s.cost
FROM production p JOIN shifts s ON (s.date_of_shift, s.department) = (p.shift_date, p.department)
