-- uses: white_space
SELECT DISTINCT ON (user_id) user_id, user_group, grid_pos
FROM user_edits, white_space
WHERE trim(user_id, blanks) <> ''
ORDER BY grid_pos
