-- uses: merge_price_changes
SELECT recipe,
       (sign(cost) * sign(weight) * ((2 * abs(cost) + abs(weight)) // (2 * abs(weight))) * 0.01)
           ::DECIMAL(18, 2) AS unit_cost,
       last_seq
FROM (SELECT recipe, (sum(amount * price_per_unit) * 10000)::HUGEINT AS cost,
             nullif(sum(amount) * 100, 0)::HUGEINT AS weight, max(last_seq) AS last_seq
      FROM ingredients_in_recipes JOIN merge_price_changes ON ingredient = name
      GROUP BY recipe)
