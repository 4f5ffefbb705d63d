-- uses: edited_groups, edited_users
SELECT user_id,
       CASE WHEN o.user_id IS NULL THEN 'gained' WHEN n.user_id IS NULL THEN 'lost' ELSE 'changed' END AS impact,
       o.home_dir AS old_home_dir, o.folder_names AS old_folder_names,
       n.home_dir AS new_home_dir, n.folder_names AS new_folder_names
FROM (SELECT user_id, home_dir, folder_names FROM user_master JOIN group_master USING (user_group)) o
FULL JOIN (SELECT user_id, home_dir, folder_names FROM edited_users JOIN edited_groups USING (user_group)) n
    USING (user_id)
WHERE impact <> 'changed' OR o.home_dir IS DISTINCT FROM n.home_dir
   OR o.folder_names IS DISTINCT FROM n.folder_names
