-- How much of each recipe was made, how often, and since when.
SELECT recipe, sum(amount)::DECIMAL(18, 2) AS total_amount, count(*) AS batches,
       min(shift_date) AS first_day
FROM production
GROUP BY ALL
