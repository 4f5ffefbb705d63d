-- uses: exact_candidates, rule_matches
SELECT src, dst, rule_update_date FROM exact_candidates
UNION
SELECT src, dst, rule_update_date FROM rule_matches
