-- uses: recipe_output
SELECT recipe, total_amount FROM recipe_output WHERE first_day > DATE '2017-04-01'
