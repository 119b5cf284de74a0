SELECT 'production' AS table_name, shift_date, department, recipe, NULL::VARCHAR AS ingredient,
       amount AS bad_value, 'amount_not_positive' AS rule_name
FROM production WHERE amount <= 0
UNION ALL SELECT 'ingredients_in_recipes', NULL, NULL, recipe, ingredient, amount,
    'amount_not_positive'
FROM ingredients_in_recipes WHERE amount <= 0
UNION ALL SELECT 'ingredients', NULL, NULL, NULL, name, price_per_unit, 'price_not_positive'
FROM ingredients WHERE price_per_unit <= 0
