-- uses: observed_steps, flip_node_universe
SELECT DISTINCT ON (depot_sku)
       depot_sku, final_depot_sku_flip, history, depth, stopped, coalesce(status, 'no_rule') AS status
FROM priced_keys
LEFT JOIN (FROM observed_steps WHERE depth <= 10 AND depot_sku IN (SELECT node FROM flip_node_universe))
    USING (depot_sku)
ORDER BY depth DESC
