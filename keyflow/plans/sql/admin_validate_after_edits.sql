-- uses: admin_sync_batch
SELECT table_name, row_key, count(*) AS user_count,
       format('Group ''{}'' is in use by {} user(s) and cannot be deleted.', row_key, count(*)) AS message
FROM admin_sync_batch JOIN edited_users ON user_group = row_key
WHERE step = 4
GROUP BY table_name, row_key
UNION ALL
SELECT table_name, row_key, NULL, error FROM admin_sync_batch WHERE step = 3 AND error IS NOT NULL
