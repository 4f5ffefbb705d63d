-- The price rows that have a depot-SKU key.
SELECT trim(depot, ' ') || trim(sku, ' ') AS depot_sku, *
FROM price_data
WHERE depot IS NOT NULL AND sku IS NOT NULL
