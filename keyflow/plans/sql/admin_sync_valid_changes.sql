-- uses: admin_sync_batch
WITH valid AS (
    SELECT c.* FROM admin_change_set c JOIN admin_sync_batch USING (table_name, row_key) WHERE error IS NULL
)
SELECT * FROM stored_rows ANTI JOIN valid USING (table_name, row_key)
UNION ALL
SELECT * EXCLUDE (change_type) FROM valid WHERE change_type <> 'deleted'
