-- uses: observed_candidates
SELECT DISTINCT ON (src) * FROM observed_candidates ORDER BY rule_update_date DESC NULLS LAST, dst
