-- uses: exact_steps
SELECT depot_sku AS src, arg_max(node, depth) AS final_depot_sku, max(depth) AS resolved_depth
FROM exact_steps
WHERE depth <= 8 AND NOT repeated
GROUP BY ALL
