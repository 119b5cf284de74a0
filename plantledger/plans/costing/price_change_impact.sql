-- uses: recipe_unit_cost, stream_unit_cost
SELECT department, sum(was)::DECIMAL(18, 2) AS cost_before, sum(now)::DECIMAL(18, 2) AS cost_after,
       sum(now - was)::DECIMAL(18, 2) AS cost_change, count(*) FILTER (was <> now) AS affected_rows
FROM (SELECT department, round(s.unit_cost * amount, 2) AS was,
    round(l.unit_cost * amount, 2) AS now
      FROM production JOIN recipe_unit_cost s USING (recipe) JOIN stream_unit_cost l USING (recipe)
      WHERE s.unit_cost IS NOT NULL)
GROUP BY department
