-- uses: key_findings
SELECT * FROM key_findings WHERE target_table IN ('ingredients', 'recipes', 'shifts')
