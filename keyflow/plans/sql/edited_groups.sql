-- uses: white_space
SELECT DISTINCT ON (user_group) user_group, home_dir, folder_names
FROM group_edits, white_space
WHERE trim(user_group, blanks) <> ''
ORDER BY grid_pos
