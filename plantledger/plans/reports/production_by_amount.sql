SELECT shift_date, department, recipe, amount FROM production WHERE amount = 1
