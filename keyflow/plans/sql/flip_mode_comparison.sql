-- uses: flip_resolve_domain, observed_steps, exact_steps
SELECT depot_sku, d.final_depot_sku_flip AS final_domain, o.final_depot_sku_flip AS final_observed, final_exact
FROM flip_resolve_domain d
JOIN observed_steps o USING (depot_sku)
JOIN (SELECT depot_sku, arg_max(node, depth) AS final_exact FROM exact_steps GROUP BY ALL) USING (depot_sku)
WHERE o.stopped AND NOT (final_domain = final_observed AND final_observed = final_exact)
