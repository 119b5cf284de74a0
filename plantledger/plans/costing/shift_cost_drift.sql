-- uses: shift_cost
SELECT date_of_shift, department, s.cost AS stored_cost,
       coalesce(r.cost, 0)::DECIMAL(18, 2) AS recomputed_cost,
       (coalesce(s.cost, 0) - recomputed_cost)::DECIMAL(18, 2) AS drift
FROM shifts s JOIN shift_cost r USING (date_of_shift, department)
WHERE abs(drift) * 10 > abs(recomputed_cost)
