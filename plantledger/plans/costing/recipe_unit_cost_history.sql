-- uses: price_change_audit
WITH lines AS (
    SELECT * FROM ingredients_in_recipes JOIN ingredients ON ingredient = name
), moments AS (
    SELECT recipe, seq FROM lines JOIN price_change_audit USING (ingredient)
    UNION SELECT recipe, NULL FROM lines
), batches AS (
    SELECT m.recipe, m.seq,
           (sum(amount * coalesce(new_price, price_per_unit)) * 10000)::HUGEINT AS cost,
           (sum(amount) * 100)::HUGEINT AS weight
    FROM (SELECT * FROM moments JOIN lines USING (recipe)) m
    ASOF LEFT JOIN price_change_audit a ON a.ingredient = m.ingredient AND m.seq >= a.seq
    GROUP BY ALL
), costs AS (
    SELECT recipe, seq,
           sign(cost) * sign(weight) * ((2 * abs(cost) + abs(weight)) // (2 * abs(weight))) AS cents
    FROM batches
    WHERE weight <> 0
    QUALIFY cents IS DISTINCT FROM lag(cents) OVER (PARTITION BY recipe ORDER BY seq NULLS FIRST)
)
SELECT recipe, row_number() OVER periods - 1 AS version_no, seq AS from_seq,
       lead(seq) OVER periods AS to_seq, (cents * 0.01)::DECIMAL(18, 2) AS unit_cost
FROM costs
WINDOW periods AS (PARTITION BY recipe ORDER BY seq NULLS FIRST)
