SELECT concat(depot, sku) AS depot_sku, count(*) AS price_rows, count(DISTINCT [depot, sku]) AS pairs,
       bool_or(depot IS NOT NULL AND sku IS NOT NULL) AS complete
FROM (SELECT trim(depot, ' ') AS depot, trim(sku, ' ') AS sku FROM price_data)
GROUP BY ALL
