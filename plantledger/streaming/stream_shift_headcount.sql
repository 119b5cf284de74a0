-- uses: merge_roster_changes
SELECT shift_date, department, count(*) AS workers FROM merge_roster_changes GROUP BY ALL
