-- uses: check_foreign_key
-- Whatever has changed since the last run, the findings are those of a full check.
FROM check_foreign_key
