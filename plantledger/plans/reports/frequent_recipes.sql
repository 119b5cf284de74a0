-- uses: recipe_output
SELECT recipe, total_amount FROM recipe_output WHERE batches > 50
