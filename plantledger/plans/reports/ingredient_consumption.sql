WITH shares AS (
    SELECT recipe, ingredient, price_per_unit,
           amount::DOUBLE / sum(amount) OVER (PARTITION BY recipe) AS share
    FROM ingredients_in_recipes JOIN ingredients ON ingredient = name
    WHERE amount > 0
)
SELECT date_trunc('month', shift_date)::DATE AS month_start, ingredient,
       sum(amount * share) AS quantity, sum(amount * share * price_per_unit) AS spend
FROM production JOIN shares USING (recipe)
WHERE amount > 0
GROUP BY ALL
