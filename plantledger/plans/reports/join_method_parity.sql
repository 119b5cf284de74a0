-- uses: production_using_ingredient, production_with_shifts, production_recipe_ingredients
WITH totals (join_name, row_count, total) AS (
    SELECT 'by_ingredient', count(*), sum(amount) FROM production_using_ingredient
    UNION ALL SELECT 'with_shifts', count(*), sum(amount) FROM production_with_shifts
    UNION ALL SELECT 'by_recipe', count(*), sum(amount) FROM production_recipe_ingredients
)
SELECT join_name, unnest([0, 1, 2]) AS variant_no, row_count, total::DECIMAL(18, 2) AS total_amount
FROM totals
