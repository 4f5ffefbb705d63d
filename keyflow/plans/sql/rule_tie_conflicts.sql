-- uses: observed_candidates
SELECT src, rule_update_date, count(*)::INTEGER AS targets,
       min(dst) AS chosen_dst, list(dst ORDER BY dst)[2] AS runner_up_dst
FROM (
    SELECT * FROM observed_candidates
    QUALIFY rank() OVER (PARTITION BY src ORDER BY rule_update_date DESC NULLS LAST) = 1
)
GROUP BY src, rule_update_date
HAVING count(*) > 1
