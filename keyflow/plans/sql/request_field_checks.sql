-- uses: white_space
WITH fields AS (
    SELECT request_id, unnest(['group_key', 'home_dir', 'folder_names']) AS field_name,
           unnest([group_key, home_dir, folder_names]) AS typed,
           unnest([true, false, false]) AS needed, unnest([128, 512, 512]) AS longest
    FROM admin_requests
    WHERE action IN ('add_group', 'update_group')
    UNION ALL
    SELECT request_id, unnest(['user_id', 'user_group']), unnest([user_id, user_group]), true, unnest([128, NULL])
    FROM admin_requests
    WHERE action IN ('add_user', 'update_user')
)
SELECT request_id, field_name,
       CASE WHEN needed AND coalesce(trim(typed, blanks), '') = '' THEN 'required'
            WHEN length(typed) > longest THEN 'too_long' END AS reason
FROM fields, white_space
WHERE reason IS NOT NULL
