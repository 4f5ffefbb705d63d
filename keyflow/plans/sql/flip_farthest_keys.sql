-- uses: flip_reachable_keys
SELECT DISTINCT ON (src) src, node AS final_depot_sku, depth AS resolved_depth
FROM flip_reachable_keys
ORDER BY depth DESC
