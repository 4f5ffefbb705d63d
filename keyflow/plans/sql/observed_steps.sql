-- uses: priced_keys, flip_latest_edges
-- Every step of the chain of each priced key and graph node, with the status it would have as the last one.
WITH RECURSIVE starts AS (
    SELECT DISTINCT depot_sku FROM (FROM priced_keys UNION ALL SELECT unnest([src, dst]) FROM flip_latest_edges)
),
walk AS (
    SELECT depot_sku, depot_sku AS node, [depot_sku] AS path, 0 AS depth, false AS repeated FROM starts
    UNION ALL
    SELECT depot_sku, dst, list_append(path, dst), depth + 1, list_contains(path, dst)
    FROM walk JOIN flip_latest_edges ON src = node
    WHERE NOT repeated
)
SELECT depot_sku, node AS final_depot_sku_flip, array_to_string(path, '->') AS history, depth,
       repeated OR dst IS NULL AS stopped,
       CASE WHEN repeated THEN 'cycle' WHEN dst IS NOT NULL THEN 'max_depth'
            WHEN depth = 0 THEN 'no_rule' ELSE 'resolved' END AS status,
       coalesce(list_contains(path, dst), false) AS repeats_next
FROM walk LEFT JOIN flip_latest_edges ON src = node
