-- uses: key_findings
SELECT * FROM key_findings
WHERE target_table IN ('ingredients_in_recipes', 'production', 'workers_on_shifts')
  AND rule_name <> 'null_key'
