-- Both stored tables as one.
SELECT 'users' AS table_name, user_id AS row_key, user_group FROM user_master
UNION ALL BY NAME
SELECT 'groups' AS table_name, user_group AS row_key, home_dir, folder_names FROM group_master
