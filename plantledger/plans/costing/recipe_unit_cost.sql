-- uses: recipe_batch_cost
-- DuckDB divides decimals as doubles, so this divides whole numbers.
SELECT recipe,
       (sign(cost) * sign(weight) * ((2 * abs(cost) + abs(weight)) // (2 * abs(weight))) * 0.01)
           ::DECIMAL(18, 2) AS unit_cost
FROM (SELECT recipe, (total_cost * 10000)::HUGEINT AS cost,
             nullif(total_amount * 100, 0)::HUGEINT AS weight
      FROM recipe_batch_cost)
