-- uses: flip_resolve_domain
SELECT depot_sku, final_depot_sku_flip, history FROM flip_resolve_domain WHERE depot_sku <> final_depot_sku_flip
