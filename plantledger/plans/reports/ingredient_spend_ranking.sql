WITH lines AS (
    SELECT recipe, ingredient, (amount * price_per_unit * 10000)::HUGEINT AS worth,
           (sum(amount) OVER (PARTITION BY recipe) * 10000)::HUGEINT AS weight
    FROM ingredients_in_recipes JOIN ingredients ON ingredient = name
    WHERE amount > 0 AND price_per_unit > 0
), output AS (
    SELECT recipe, (sum(amount) * 100)::HUGEINT AS made
    FROM production WHERE amount > 0 GROUP BY ALL
), spends AS (
    SELECT ingredient,
           (sum((2 * made * worth + weight) // (2 * weight)) * 0.01)::DECIMAL(24, 2) AS spend
    FROM lines JOIN output USING (recipe)
    GROUP BY ALL
)
SELECT ingredient, spend, row_number() OVER ranking AS spend_rank,
       (sum(spend) OVER ranking)::DECIMAL(24, 2) AS cumulative_spend,
       sum(spend) OVER ranking / sum(spend) OVER () AS cumulative_share
FROM spends
WHERE spend > 0
WINDOW ranking AS (ORDER BY spend DESC, ingredient)
