-- uses: domain_steps
SELECT depot_sku, depth + 1 AS hop, src, dst, rule_update_date, wildcards
FROM domain_steps JOIN domain_edges ON src = node
WHERE NOT repeated
