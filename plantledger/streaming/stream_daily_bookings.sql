-- uses: production_legs
SELECT changed_at::DATE AS entry_date, department,
       count(*) FILTER (sign > 0) AS bookings, count(*) FILTER (sign < 0) AS withdrawals,
       sum(if(sign > 0, amount, 0))::DECIMAL(18, 2) AS booked_amount,
       sum(if(sign < 0, amount, 0))::DECIMAL(18, 2) AS withdrawn_amount,
       sum(sign * amount)::DECIMAL(18, 2) AS net_amount
FROM production_legs
GROUP BY ALL
