-- uses: rule_matches, flip_latest_edges
WITH scored AS (
    SELECT m.* EXCLUDE (copies, depot, prode, shade, pack, src, dst), true AS fits,
           m.dst = e.dst AND m.rule_update_date IS NOT DISTINCT FROM e.rule_update_date AS wins
    FROM rule_matches m JOIN flip_latest_edges e ON e.src = m.src
    UNION ALL
    SELECT * EXCLUDE (copies), false, false FROM trimmed_rules
)
SELECT *, CASE WHEN matched = 0 THEN 'unmatched' WHEN won = 0 THEN 'overridden'
               WHEN won < matched THEN 'partial' ELSE 'in_force' END AS verdict
FROM (
    SELECT * EXCLUDE (fits, wins), count(*) FILTER (fits) AS matched, count(*) FILTER (wins) AS won
    FROM scored
    GROUP BY ALL
)
