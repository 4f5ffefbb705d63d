-- uses: edited_users
SELECT row_number() OVER (ORDER BY appended, grid_pos, user_id) - 1 AS row_id, user_id, user_group, appended
FROM (
    SELECT user_id, user_group, 0 AS grid_pos, false AS appended FROM user_master
    UNION ALL
    SELECT user_id, user_group, grid_pos, true FROM edited_users ANTI JOIN user_master USING (user_id)
)
