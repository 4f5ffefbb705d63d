-- uses: stripped_requests
WITH new_groups AS (
    SELECT request_id, 'groups' AS table_name, coalesce(group_key, '') AS row_key,
           CASE WHEN group_key IS NULL THEN 'key_required'
                WHEN group_key IN (SELECT user_group FROM group_master)
                  OR row_number() OVER (PARTITION BY group_key ORDER BY ts, request_id) > 1 THEN 'already_exists'
                ELSE 'created' END AS outcome
    FROM stripped_requests
    WHERE action = 'add_group'
),
new_users AS (
    SELECT *, user_group IN (SELECT user_group FROM group_master UNION SELECT row_key FROM new_groups) AS known
    FROM stripped_requests
    WHERE action = 'add_user'
)
SELECT * FROM new_groups
UNION ALL
SELECT request_id, 'users', coalesce(user_id, ''),
       CASE WHEN user_id IS NULL THEN 'key_required'
            WHEN user_group IS NULL THEN 'group_required'
            WHEN user_id IN (SELECT user_id FROM user_master) OR bool_or(known) OVER earlier THEN 'already_exists'
            WHEN NOT known THEN 'unknown_group'
            ELSE 'created' END
FROM new_users
WINDOW earlier AS (PARTITION BY user_id ORDER BY ts, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
