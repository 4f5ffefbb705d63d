-- uses: flip_resolve_domain
SELECT (row_number() OVER (ORDER BY depth DESC, depot_sku))::INTEGER AS place, * EXCLUDE (stopped)
FROM flip_resolve_domain
QUALIFY place <= 100
