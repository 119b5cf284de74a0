-- uses: production_legs
SELECT department, date_trunc('month', shift_date)::DATE AS month_start, count(*) AS late_legs,
       count(DISTINCT shift_date) AS shift_count, sum(sign * amount)::DECIMAL(18, 2) AS net_amount,
       max(changed_at::DATE - shift_date)::INT AS max_delay_days
FROM production_legs
WHERE changed_at::DATE - shift_date > 1
GROUP BY ALL
