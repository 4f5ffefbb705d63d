-- uses: trimmed_rules
SELECT *, row_number() OVER (ORDER BY trimmed_rules) AS rule_no FROM trimmed_rules
