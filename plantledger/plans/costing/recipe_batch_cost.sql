SELECT recipe,
       sum(amount)::DECIMAL(18, 2) AS total_amount,
       sum(amount * price_per_unit)::DECIMAL(24, 4) AS total_cost
FROM ingredients_in_recipes JOIN ingredients ON ingredient = name
GROUP BY recipe
