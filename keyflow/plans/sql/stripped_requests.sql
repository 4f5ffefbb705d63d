-- uses: white_space
-- The change requests with their fields stripped and blanks as null.
SELECT request_id, ts, action,
       nullif(trim(principal, blanks), '') AS principal,
       nullif(trim(group_key, blanks), '') AS group_key,
       nullif(trim(home_dir, blanks), '') AS home_dir,
       nullif(trim(folder_names, blanks), '') AS folder_names,
       nullif(trim(user_id, blanks), '') AS user_id,
       nullif(trim(user_group, blanks), '') AS user_group
FROM admin_requests, white_space
