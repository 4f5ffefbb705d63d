-- uses: edited_groups, edited_users
SELECT *, format('User ''{}'' refers to unknown group ''{}''.', user_id, coalesce(user_group, 'None')) AS message
FROM (
    SELECT 'stored' AS side, user_id, user_group FROM user_master ANTI JOIN group_master USING (user_group)
    UNION ALL
    SELECT 'edited', user_id, user_group FROM edited_users ANTI JOIN edited_groups USING (user_group)
)
