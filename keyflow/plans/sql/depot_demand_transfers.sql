-- uses: flip_resolve_domain
SELECT substr(depot_sku, 1, 4) AS from_depot, substr(final_depot_sku_flip, 1, 4) AS to_depot,
       count(DISTINCT depot_sku) AS moved_keys,
       coalesce(sum(planned_qty), 0)::BIGINT AS moved_qty,
       coalesce(sum(planned_qty * unit_price::DECIMAL(24, 2)), 0)::DECIMAL(38, 2) AS moved_value
FROM keyed_prices JOIN flip_resolve_domain USING (depot_sku)
WHERE from_depot <> to_depot
GROUP BY ALL
