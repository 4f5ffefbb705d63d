-- uses: observed_steps
WITH cycles AS (
    SELECT depot_sku AS node, min(final_depot_sku_flip) AS cycle_id, max(depth) AS cycle_length
    FROM observed_steps
    GROUP BY depot_sku
    HAVING bool_or(depth > 0 AND final_depot_sku_flip = depot_sku)
)
SELECT node, cycle_id, cycle_length, depth AS place, rule_update_date
FROM cycles
JOIN observed_steps ON depot_sku = cycle_id AND final_depot_sku_flip = node AND depth < cycle_length
JOIN flip_latest_edges ON src = node
