-- uses: observed_candidates
SELECT src, list_sort(list(DISTINCT dst)) AS adj, count(DISTINCT dst)::INTEGER AS targets
FROM observed_candidates
GROUP BY src
