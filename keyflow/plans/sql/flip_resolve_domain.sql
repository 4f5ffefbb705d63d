-- uses: domain_steps
SELECT DISTINCT ON (depot_sku)
       depot_sku, node AS final_depot_sku_flip, array_to_string(path, '->') AS history, depth, true AS stopped,
       CASE WHEN depth = 0 THEN 'no_rule' WHEN repeated THEN 'cycle' ELSE 'resolved' END AS status
FROM domain_steps
ORDER BY depth DESC
