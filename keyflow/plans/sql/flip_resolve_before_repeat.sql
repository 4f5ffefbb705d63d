-- uses: observed_steps
SELECT DISTINCT ON (depot_sku)
       depot_sku, final_depot_sku_flip, history, depth, stopped OR repeats_next AS stopped,
       CASE WHEN repeats_next THEN 'cycle' ELSE status END AS status
FROM observed_steps s JOIN priced_keys USING (depot_sku)
WHERE depth <= 10 AND s.status <> 'cycle'
ORDER BY depth DESC
