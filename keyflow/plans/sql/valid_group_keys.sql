-- uses: edited_groups
SELECT user_group, row_number() OVER (ORDER BY user_group) AS place, count(user_id) AS stored_users
FROM edited_groups LEFT JOIN user_master USING (user_group)
GROUP BY user_group
