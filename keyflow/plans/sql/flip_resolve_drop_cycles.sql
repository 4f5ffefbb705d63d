-- uses: observed_steps
SELECT * EXCLUDE (repeats_next)
FROM observed_steps JOIN priced_keys USING (depot_sku)
WHERE depth <= 10 AND (stopped OR depth = 10) AND status <> 'cycle'
