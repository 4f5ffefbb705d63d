-- uses: observed_steps, flip_node_universe
SELECT * EXCLUDE (repeats_next)
FROM observed_steps
WHERE stopped AND depot_sku IN (SELECT node FROM flip_node_universe)
