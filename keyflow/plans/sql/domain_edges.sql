-- uses: domain_candidates
SELECT DISTINCT ON (src) * FROM domain_candidates ORDER BY rule_update_date DESC NULLS LAST, dst, wildcards
