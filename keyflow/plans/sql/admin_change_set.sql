-- uses: stored_rows, edited_groups, edited_users
WITH edited_rows AS (
    SELECT 'users' AS table_name, user_id AS row_key, user_group FROM edited_users
    UNION ALL BY NAME
    SELECT 'groups' AS table_name, user_group AS row_key, home_dir, folder_names FROM edited_groups
)
SELECT table_name, row_key, change_type, user_group, home_dir, folder_names
FROM (
    SELECT *, 'added' AS change_type FROM edited_rows ANTI JOIN stored_rows USING (table_name, row_key)
    UNION ALL
    SELECT *, 'deleted' FROM stored_rows ANTI JOIN edited_rows USING (table_name, row_key)
    UNION ALL
    SELECT *, 'edited'
    FROM (FROM edited_rows EXCEPT FROM stored_rows) SEMI JOIN stored_rows USING (table_name, row_key)
)
