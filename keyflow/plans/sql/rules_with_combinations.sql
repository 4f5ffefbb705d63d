-- uses: rule_matches
-- Like rule_matches, but a rule that fits nothing appears once, without a combination.
SELECT * EXCLUDE (src, dst) FROM rule_matches
UNION ALL BY NAME
(FROM trimmed_rules EXCEPT SELECT * EXCLUDE (depot, prode, shade, pack, src, dst) FROM rule_matches)
