SELECT user_group, home_dir, folder_names
FROM group_master
WHERE contains(lower(home_dir), 'archive') OR contains(lower(folder_names), 'archive')
