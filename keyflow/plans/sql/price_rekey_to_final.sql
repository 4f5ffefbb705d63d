-- uses: flip_resolve_domain
SELECT p.*, final_depot_sku_flip, depth
FROM price_data p LEFT JOIN flip_resolve_domain ON depot_sku = trim(depot, ' ') || trim(sku, ' ')
