-- uses: priced_keys, flip_latest_edges
SELECT depot_sku, coalesce(dst, depot_sku) AS depot_sku_flip, dst IS NOT NULL AS has_rule
FROM priced_keys LEFT JOIN flip_latest_edges ON src = depot_sku
