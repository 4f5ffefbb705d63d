-- uses: stripped_requests, ticked_keys, stored_rows
WITH named AS (
    SELECT request_id, unnest(['groups', 'groups', 'users']) AS table_name,
           unnest([group_key, user_group, user_id]) AS row_key
    FROM stripped_requests
    UNION ALL
    SELECT request_id, replace(action, 'delete_', ''), row_key
    FROM ticked_keys
    WHERE action IN ('delete_groups', 'delete_users')
)
SELECT table_name, row_key, count(DISTINCT request_id) AS requests, count(s.row_key) > 0 AS is_stored
FROM named LEFT JOIN stored_rows s USING (table_name, row_key)
WHERE row_key IS NOT NULL
GROUP BY table_name, row_key
