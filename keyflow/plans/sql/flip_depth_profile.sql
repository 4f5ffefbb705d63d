-- uses: flip_resolve_domain
SELECT status, depth, count(DISTINCT depot_sku) AS start_keys,
       count(DISTINCT depot_sku) FILTER (depot_sku <> final_depot_sku_flip) AS changed_keys,
       count(DISTINCT final_depot_sku_flip) AS final_keys, count(*) AS price_rows
FROM keyed_prices JOIN flip_resolve_domain USING (depot_sku)
GROUP BY ALL
