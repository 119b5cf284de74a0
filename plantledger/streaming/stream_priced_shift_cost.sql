-- uses: cost_ledger
SELECT shift_date AS date_of_shift, department, last(balance ORDER BY seq, feed, leg) AS cost
FROM cost_ledger
GROUP BY ALL
