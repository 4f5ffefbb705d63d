-- uses: observed_steps
SELECT depot_sku AS src, final_depot_sku_flip AS node, min(depth) AS depth
FROM observed_steps JOIN priced_keys USING (depot_sku)
WHERE depth <= 8
GROUP BY ALL
