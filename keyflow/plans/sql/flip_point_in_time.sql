-- uses: keyed_prices, domain_candidates
WITH RECURSIVE dated AS (
    SELECT src, coalesce(rule_update_date, DATE '-infinity') AS valid_from, min(dst) AS dst
    FROM domain_candidates
    GROUP BY ALL
),
edges AS MATERIALIZED (
    SELECT *, lead(valid_from, 1, DATE 'infinity') OVER (PARTITION BY src ORDER BY valid_from) AS valid_to
    FROM dated
),
walk AS (
    SELECT DISTINCT depot_sku, date_trunc('month', price_date)::DATE AS month_start, depot_sku AS node,
           [depot_sku] AS path, 0 AS depth, false AS repeated
    FROM keyed_prices
    WHERE price_date IS NOT NULL
    UNION ALL
    SELECT depot_sku, month_start, dst, list_append(path, dst), depth + 1, list_contains(path, dst)
    FROM walk JOIN edges ON src = node AND valid_from <= month_start AND month_start < valid_to
    WHERE NOT repeated
)
SELECT DISTINCT ON (depot_sku, month_start)
       depot_sku, month_start, node AS final_depot_sku_flip, depth,
       CASE WHEN depth = 0 THEN 'no_rule' WHEN repeated THEN 'cycle' ELSE 'resolved' END AS status
FROM walk
ORDER BY depth DESC
