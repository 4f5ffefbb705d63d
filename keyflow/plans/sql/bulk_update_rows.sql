-- uses: stripped_requests, stored_rows
WITH offered AS (
    SELECT * FROM stored_rows
    UNION ALL BY NAME
    SELECT 'groups' AS table_name, group_key AS row_key, home_dir, folder_names, ts, request_id
    FROM stripped_requests
    WHERE action = 'update_group'
    UNION ALL BY NAME
    SELECT 'users' AS table_name, user_id AS row_key, user_group, ts, request_id
    FROM stripped_requests
    WHERE action = 'update_user' AND user_group IN (SELECT user_group FROM group_master)
)
SELECT DISTINCT ON (table_name, row_key)
       table_name, row_key, user_group, home_dir, folder_names, request_id AS updated_by_request
FROM offered SEMI JOIN stored_rows USING (table_name, row_key)
ORDER BY ts DESC NULLS LAST, request_id DESC
