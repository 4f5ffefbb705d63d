-- uses: admin_change_set
WITH judged AS (
    SELECT table_name, row_key, change_type,
           CASE WHEN table_name = 'groups' THEN if(change_type = 'deleted', 4, 1)
                ELSE if(change_type = 'deleted', 2, 3) END AS step,
           CASE WHEN step = 3 AND g.user_group IS NULL
                THEN format('User ''{}'' refers to unknown group ''{}''.', row_key, coalesce(c.user_group, 'None'))
                WHEN step = 4 AND members > 0
                THEN format('Group ''{}'' is in use by {} user(s) and cannot be deleted.', row_key, members)
           END AS error
    FROM admin_change_set c
    LEFT JOIN edited_groups g ON g.user_group = c.user_group
    LEFT JOIN (SELECT user_group, count(*) AS members FROM user_master GROUP BY ALL) m ON m.user_group = row_key
)
SELECT *, count(error) OVER () = 0 AS applied FROM judged
