WITH stored AS (
    SELECT 'groups' AS table_name, user_group AS row_key FROM group_master
    UNION ALL SELECT 'users', user_id FROM user_master
),
edited AS (
    SELECT 'groups' AS table_name, user_group AS row_key, count(*) AS n FROM group_edits GROUP BY user_group
    UNION ALL SELECT 'users', user_id, count(*) FROM user_edits GROUP BY user_id
)
SELECT table_name, row_key,
       CASE WHEN n IS NULL THEN 'only_stored' WHEN stored.row_key IS NULL THEN 'only_edited'
            ELSE 'both' END AS presence,
       coalesce(n, 0) AS edit_rows
FROM stored FULL JOIN edited USING (table_name, row_key)
WHERE row_key IS NOT NULL
