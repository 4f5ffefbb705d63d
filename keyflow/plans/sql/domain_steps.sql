-- uses: priced_keys, domain_edges
-- Every step of the chain of each priced key.
WITH RECURSIVE walk AS (
    SELECT depot_sku, depot_sku AS node, [depot_sku] AS path, 0 AS depth, false AS repeated FROM priced_keys
    UNION ALL
    SELECT depot_sku, dst, list_append(path, dst), depth + 1, list_contains(path, dst)
    FROM walk JOIN domain_edges ON src = node
    WHERE NOT repeated
)
SELECT * FROM walk
