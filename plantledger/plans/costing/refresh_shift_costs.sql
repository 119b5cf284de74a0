-- uses: stream_priced_shift_cost
SELECT * FROM stream_priced_shift_cost
UNION ALL
SELECT * FROM shifts ANTI JOIN stream_priced_shift_cost USING (date_of_shift, department)
