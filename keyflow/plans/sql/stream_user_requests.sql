-- uses: stripped_requests, ticked_keys
-- After a user's last delete, the first add creates them; that add and the updates after it set the group.
WITH acts AS (
    SELECT user_id, user_group, 'add_user' AS action, NULL::BIGINT AS request_id FROM user_master
    UNION ALL
    SELECT user_id, user_group, action, request_id
    FROM stripped_requests
    WHERE action IN ('add_user', 'update_user') AND user_id IS NOT NULL
      AND user_group IN (SELECT user_group FROM group_master)
),
since_delete AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY request_id NULLS FIRST) AS turn
    FROM acts a
    WHERE NOT EXISTS (
        FROM ticked_keys d
        WHERE d.action = 'delete_users' AND row_key = user_id AND coalesce(d.request_id > a.request_id, true)
    )
),
created AS (SELECT user_id, min(turn) AS first_add FROM since_delete WHERE action = 'add_user' GROUP BY ALL)
SELECT DISTINCT ON (user_id) user_id, user_group
FROM since_delete JOIN created USING (user_id)
WHERE turn = first_add OR action = 'update_user'
ORDER BY turn DESC
