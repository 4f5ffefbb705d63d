-- uses: exact_candidates
SELECT DISTINCT ON (src) * FROM exact_candidates ORDER BY rule_update_date DESC NULLS LAST, dst
