-- uses: flip_resolve_domain
WITH RECURSIVE old_edges AS MATERIALIZED (
    SELECT DISTINCT ON (src) src, dst
    FROM domain_candidates
    WHERE known_from < DATE '2025-07-01'
    ORDER BY rule_update_date DESC NULLS LAST, dst
),
walk AS (
    SELECT DISTINCT depot_sku, depot_sku AS node, [depot_sku] AS path, false AS repeated
    FROM keyed_prices
    WHERE price_date IS NULL OR price_date < DATE '2025-07-01'
    UNION ALL
    SELECT depot_sku, dst, list_append(path, dst), list_contains(path, dst)
    FROM walk JOIN old_edges ON src = node
    WHERE NOT repeated
),
old_mapping AS (SELECT DISTINCT ON (depot_sku) * FROM walk ORDER BY len(path) DESC)
SELECT depot_sku, final_depot_sku_flip, history, node AS previous_final,
       CASE WHEN node IS NULL THEN 'inserted' WHEN history <> array_to_string(path, '->') THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM flip_resolve_domain LEFT JOIN old_mapping USING (depot_sku)
