-- uses: observed_steps
-- The result of a run that ends within its budget.
SELECT * EXCLUDE (repeats_next) FROM observed_steps JOIN priced_keys USING (depot_sku) WHERE stopped
